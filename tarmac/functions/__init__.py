"""Column-expression helpers shared by the operators."""

from tarmac.functions.numeric import (
    lenient_number, nan_to_null, ratio, round_half_even, round_half_up, zero_fill,
)
from tarmac.functions.text import (
    ascii_digits, normalize_code, strip_ws, contains_any, utc_clock,
)
