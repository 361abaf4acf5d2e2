"""Spark SQL array expression builders whose cost stays near linear in the number of spans in a text."""


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Build SQL for a stride-doubling prefix scan of a non-empty array. `combine` is a two-operand format string."""
    combine_expr = combine.format("own", "so_far[at - shiftleft(1, stride)]")
    stride_exponents = f"sequence(0, int(log2(size({values}))))"
    step_expr = f"transform(so_far, (own, at) -> if(at < shiftleft(1, stride), own, {combine_expr}))"
    return f"aggregate({stride_exponents}, {values}, (so_far, stride) -> {step_expr})"


def matches(text: str, pattern: str) -> str:
    """Build SQL that checks `text` for a match of `pattern`, which must not contain a single quote."""
    return f"({text} RLIKE r'{pattern}')"


def keep_chars(text: str, char_class: str) -> str:
    """Build SQL that strips all characters outside a regex character class from `text`."""
    return f"regexp_replace({text}, r'[^{char_class}]', '')"


def passes_luhn(text: str) -> str:
    """Build SQL that checks whether `text` has 13 to 19 digits with a valid Luhn checksum."""
    digit = "int(substr(digits, place, 1))"
    term = f"if(place % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}])"
    checksum = (
        f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {term})"
    )
    is_valid = f"if(length(digits) BETWEEN 13 AND 19, {checksum} % 10 = 0, false)"
    return let("digits", f"reverse({keep_chars(text, '0-9')})", is_valid)
