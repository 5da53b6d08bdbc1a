"""Data quality: validation rules, reject reasons and source data audits."""
