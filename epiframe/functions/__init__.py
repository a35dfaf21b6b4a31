"""Column expressions: lenient number typing, strict dates, exact decimal rates."""

from epiframe.functions.numbers import (
    NUMBER_PATTERN,
    is_unparsable,
    lenient_double,
    lenient_doubles,
    lenient_long,
    lenient_longs,
    typed_date,
)
from epiframe.functions.rates import scaled_rate
from epiframe.functions.scoring import completeness_score

__all__ = [
    "NUMBER_PATTERN",
    "completeness_score",
    "is_unparsable",
    "lenient_double",
    "lenient_doubles",
    "lenient_long",
    "lenient_longs",
    "scaled_rate",
    "typed_date",
]
