"""Row-level helpers: native column expressions and a small PNG codec."""
