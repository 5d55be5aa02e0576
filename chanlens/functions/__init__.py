"""Column-level helpers.  Every helper returns a JVM-side expression, so it stays
inside whole-stage code generation; none calls Python per row."""

from chanlens.functions.text import (
    ascii_lower, code_prefix, code_starts, is_blank, is_paid_search, iso_date, parse_cost,
    phone_suffix, tag_has,
)
