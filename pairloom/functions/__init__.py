"""Row-level column expressions and text encoders used by the operators."""
