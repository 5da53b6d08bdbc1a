"""Command-line interface. Each public function in ``jobs``, ``streams`` and ``tables`` is a subcommand."""
