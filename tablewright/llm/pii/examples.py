"""Labelled training sentences for use when no annotated corpus is available. All values are synthetic.

Template placeholders: `#` is a digit, `^` an uppercase letter, `~` a lowercase letter, `%` a hexadecimal digit and `*`
any letter or digit.
"""

import string

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import materialize_table

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}
_GENERIC_PREFIXES = ("", "~~~~ ~~ ", "and then ", "~~~~~. ", "| ", "~~~~~~~, ")
_SUFFIXES = (
    "",
    ".",
    " today.",
    ", thanks.",
    " ~~~ ~~~~~.",
    " | ~~~~",
    "!!",
    ". ^~~~ ~~",
)

_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "+1 (###) ###-####",
    "+## ### ### ####",
)
_CARDS = (
    "4###############",
    "5###############",
    "2###############",
    "4### #### #### ####",
    "5###-####-####-####",
)
_CODES = (
    "###-##-####",
    "###-###-####",
    "##########",
    "4###############",
    "978-#-##-######-#",
    "######",
    "##",
    "####",
)
_DATES = ("##/##/19##", "19##-0#-1#", "#.#.20##")
_NAMES = ("^~~~ ^~~~~~", "^~~~~~~ ^~~~", "^~ ^~~", "^~~~~~~~~ ^~~~~~~~~~")
_HASHES = ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%")
_WORDS = ("~~~~~~", "~~~~~~~~~~", "^~~~~~~", "~~~~~_~~~~", "~~~~~~##")
_EMAILS = (
    "~~~~~.##@~~~~.example",
    "~~~~ at ~~~~~ dot com",
    "~~~.~~~[at]~~~~[dot]org",
    "~~~~ (at) ~~~~.net",
)
_IP_ADDRESSES = (
    "1##.##.#.1#",
    "##.1##.##.#",
    "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
    "fe80::%%%%:%%%:%%%%",
)
_API_KEYS = (
    "AKIA^#^^^^#^^^^^^#^^",
    "AKIA^^^^^^^^^^^^^^^#",
    "ghp_#" + "*" * 35,
    "sk-#" + "*" * 31,
)

# Each case is (PII kind or None for a negative example, value templates, prefix templates).
CASES = (
    ("email", _EMAILS, _GENERIC_PREFIXES),
    (
        "email",
        ("~~~~~ at ~~~~~~ dot ~~ dot uk", "~~~~ @ ~~~~~.com"),
        ("write to ", "email: ", "reach me, "),
    ),
    ("ip", _IP_ADDRESSES, (*_GENERIC_PREFIXES, "login from ", "client ip ", "host: ")),
    (
        "phone",
        _PHONES,
        (*_GENERIC_PREFIXES, "call ", "Phone: ", "tel. ", "my mobile is "),
    ),
    ("card", _CARDS, (*_GENERIC_PREFIXES, "card ", "paid with Visa ", "Card number: ")),
    (
        "card",
        ("3### ###### #####", "##########", "####-######-##"),
        ("card ", "account no. ", "charge it to "),
    ),
    (
        "national_id",
        ("###-##-####",),
        (*_GENERIC_PREFIXES, "SSN ", "social security number ", "Tax ID: "),
    ),
    (
        "iban",
        ("DE## #### #### #### #### ##", "GB##^^^^##############"),
        (*_GENERIC_PREFIXES, "IBAN ", "transfer to "),
    ),
    ("birth_date", _DATES, ("born on ", "Date of birth: ", "DOB ", "her birthday is ")),
    (
        "address",
        ("## ^~~~~ Street", "#### ^~~ ^~~~~ Avenue", "# ^~~~~~ Rd"),
        (*_GENERIC_PREFIXES, "lives at ", "ship to "),
    ),
    ("secret", _API_KEYS, _GENERIC_PREFIXES),
    (
        "secret",
        (*_HASHES, "%" * 16, "*" * 10, "*" * 24),
        ('token = "', "password=", "api_key: ", "SECRET=", "pwd: "),
    ),
    ("secret", _WORDS, ("password=", "Password: ", 'secret = "')),
    (
        "person",
        _NAMES,
        (
            "Dear ",
            "my name is ",
            "Mr. ",
            "Dr ",
            "Patient: ",
            "signed by ",
            "Regards, ",
            "Name: ",
        ),
    ),
    (
        None,
        _CODES,
        (
            "order ",
            "Invoice no. ",
            "ISBN ",
            "SKU: ",
            "serial ",
            "part number ",
            "tracking ",
            "ticket ",
        ),
    ),
    (
        None,
        (
            "##",
            "###",
            "19##",
            "#####",
            "## ##",
            "19##-20##",
            "1#########",
            "1############",
            "# ### ###",
        ),
        _GENERIC_PREFIXES,
    ),
    (
        None,
        ("######", "4###############", "## ###"),
        ("$", "total ", "0.", "it costs € "),
    ),
    (
        None,
        ("#.#.###0.####", "10.0.#####.###", "##:##:##", "#:##:##", "+# ###", "+##.##"),
        (*_GENERIC_PREFIXES, "build "),
    ),
    (None, _DATES, (*_GENERIC_PREFIXES, "published ", "updated on ", "Date: ")),
    (None, _HASHES, (*_GENERIC_PREFIXES, "commit ", "sha256: ", "checksum=", "md5 ")),
    (
        None,
        ("~~~~/~~~~~-~~~~-20##/~~~~~", "^~~~~_~~~~~_~~~~~~_##", "~" * 22 + "#"),
        (*_GENERIC_PREFIXES, "see "),
    ),
    (
        None,
        (*_WORDS, "//~~~~.example/~~~~", "######"),
        ("Note: ", "mode=", "https:", 'class="', "x = ", "~~~~~: "),
    ),
    (None, _NAMES, (*_GENERIC_PREFIXES, "in ", "the ", "we flew to ", "~~~ is ")),
    (None, ("look at ~~~~~.com", "~~~~~ at ~~~~.^~~"), _GENERIC_PREFIXES),
)


def _sql_array(items) -> str:
    return f"array({', '.join(items)})"


def _sql_string_array(items) -> str:
    return _sql_array(f"'{item}'" for item in items)


def _random_choice_sql(options: str, salt: str) -> str:
    return f"{options}[int(pmod(xxhash64(id, {salt}), size({options})))]"


def _fill_template_sql(template: str, salt: int) -> str:
    """Build SQL that replaces each placeholder in the template with a random character."""
    when_clauses = " ".join(
        f"WHEN '{placeholder}' THEN substr('{alphabet}', 1 + int(pmod(xxhash64(id, {salt}, at), {len(alphabet)})), 1)"
        for placeholder, alphabet in _ALPHABETS.items()
    )
    return f"array_join(transform(split({template}, ''), (sign, at) -> CASE sign {when_clauses} ELSE sign END), '')"


def seed_examples(spark: SparkSession, per_case: int = 300) -> DataFrame:
    """Generate `per_case` sentences for each of `CASES`, with the `text` and `spans` that `fit_span_model` expects."""
    cases_expr = _sql_array(
        f"""struct('{kind or ""}' AS kind, {_sql_string_array(templates)} AS shapes, {_sql_string_array(prefixes)} AS leads)"""
        for kind, templates, prefixes in CASES
    )
    cases_df = spark.range(per_case * len(CASES)).selectExpr(
        "id", f"{cases_expr}[int(id % {len(CASES)})] AS example"
    )
    parts_df = cases_df.selectExpr(
        "example.kind",
        f"{_fill_template_sql(_random_choice_sql('example.leads', '1'), 2)} AS lead",
        f"{_fill_template_sql(_random_choice_sql('example.shapes', '3'), 4)} AS value",
        f"{_fill_template_sql(_random_choice_sql(_sql_string_array(_SUFFIXES), '5'), 6)} AS ending",
    )
    spans = "if(kind = '', NULL, array(struct(kind, length(lead) AS start, length(lead || value) AS end))) AS spans"
    return materialize_table(
        parts_df.selectExpr("lead || value || ending AS text", spans)
    )
