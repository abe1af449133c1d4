"""DataFrame operators: message checks, series, features, scoring, serving and monitoring."""
