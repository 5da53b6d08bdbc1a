"""What every job needs from its surroundings: a session, shared working space, and figures measured on the way."""
