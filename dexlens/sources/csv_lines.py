"""Typed trades from raw CSV text lines, with malformed lines set aside in a quarantine.

The lines arrive as a table (file_name, line_no, line), so parsing is a
row-level projection that Spark spreads over any number of files.  A data
line is a comma-separated list of double-quoted fields with inner quotes
doubled; the whole line must have that shape, exactly 21 fields, integer
positions and decimals that are exact at 9 places and fit decimal(20,9).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.schema import DECIMAL_NAMES, INTEGER_NAMES, TRADE_COLUMNS, TRADE_NAMES

HEADER = ",".join(f'"{name}"' for name in TRADE_NAMES)
#: Possessive repeats never step back, so a field may be of any length.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
LINE_SHAPE = rf"^{FIELD}(?:,{FIELD})*+\z"
NUMBER = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"


def _exact_at_9(text: Column) -> Column:
    """True when the number text has at most 9 decimal places once its exponent is applied."""
    int_part = F.regexp_extract(text, NUMBER, 2)
    frac_part = F.regexp_extract(text, NUMBER, 3)
    exp_text = F.regexp_extract(text, NUMBER, 4)
    exponent = F.when(exp_text == "", F.lit(0)).otherwise(exp_text.try_cast("int"))
    digits = F.concat(int_part, frac_part)
    trailing = F.length(digits) - F.length(F.regexp_replace(digits, "0+$", ""))
    scale = F.length(frac_part) - exponent - trailing
    shaped = text.rlike(NUMBER) & (F.length(digits) > 0)
    return F.coalesce(shaped & ((scale <= 9) | (F.length(F.regexp_replace(digits, "0", "")) == 0)), F.lit(False))


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty, non-header line with its parsed fields and a reject reason (NULL when valid)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    cleaned = lines.select("file_name", "line_no", "line", text.alias("_text"))
    data = cleaned.where((F.col("line_no") != 1) & (F.col("_text") != F.lit(HEADER)) & (F.col("_text") != ""))
    fields = F.transform(F.regexp_extract_all(F.col("_text"), F.lit(f"({FIELD})"), 1), lambda f: F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', ""))
    unquoted = F.transform(fields, lambda f: F.regexp_replace(f, '""', '"'))
    parsed = data.select("*", F.col("_text").rlike(LINE_SHAPE).alias("_shaped"), unquoted.alias("_f"))
    cols = []
    checks = []
    for i, (name, dtype) in enumerate(TRADE_COLUMNS):
        raw = F.col("_f")[i]
        if name in INTEGER_NAMES:
            value = F.expr(f"try_cast(_f[{i}] AS BIGINT)")
            checks.append((value.isNull(), "bad_integer"))
        elif name in DECIMAL_NAMES:
            value = F.expr(f"try_cast(_f[{i}] AS DECIMAL(20,9))")
            checks.append(((~_exact_at_9(F.trim(raw))) | value.isNull(), "bad_decimal"))
        else:
            value = raw
        cols.append(value.cast(dtype).alias(name))
    reason = F.when(~F.col("_shaped"), F.lit("malformed_quotes")).when(F.size("_f") != len(TRADE_COLUMNS), F.lit("wrong_field_count"))
    for failed, label in checks:
        reason = reason.when(failed, F.lit(label))
    return parsed.select("file_name", "line_no", "line", *cols, reason.alias("reason"))


def load_trades_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed trades with file_name and line_no, quarantine of file_name, line_no, line, reason)."""
    parsed = parse_trade_lines(lines)
    valid = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *TRADE_NAMES)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return valid, quarantine


def _duck_number_ok(field: str) -> str:
    pattern = NUMBER.replace("'", "''")
    int_part = f"regexp_extract({field}, '{pattern}', 2)"
    frac_part = f"regexp_extract({field}, '{pattern}', 3)"
    exp_text = f"regexp_extract({field}, '{pattern}', 4)"
    digits = f"({int_part} || {frac_part})"
    exponent = f"(CASE WHEN {exp_text} = '' THEN 0 ELSE CAST({exp_text} AS INTEGER) END)"
    trailing = f"(length({digits}) - length(regexp_replace({digits}, '0+$', '')))"
    scale = f"(length({frac_part}) - {exponent} - {trailing})"
    zero = f"(length(regexp_replace({digits}, '0', '', 'g')) = 0)"
    return f"(regexp_matches({field}, '{pattern}') AND length({digits}) > 0 AND ({scale} <= 9 OR {zero}))"


def _load_sql() -> str:
    field = r'"(?:[^"]|"")*"'
    shape = rf"^{field}(?:,{field})*$"
    casts = []
    ok = [f"regexp_matches(t, '{shape}')", f"len(f) = {len(TRADE_COLUMNS)}"]
    for i, (name, _) in enumerate(TRADE_COLUMNS, start=1):
        ref = f"f[{i}]"
        if name in INTEGER_NAMES:
            casts.append(f"TRY_CAST({ref} AS BIGINT) AS {name}")
            ok.append(f"TRY_CAST({ref} AS BIGINT) IS NOT NULL")
        elif name in DECIMAL_NAMES:
            casts.append(f"TRY_CAST(TRY_CAST(trim({ref}) AS DOUBLE) AS DECIMAL(20,9)) AS {name}_approx")
            casts.append(f"TRY_CAST(trim({ref}) AS DECIMAL(38,9)) AS {name}")
            ok.append(_duck_number_ok(f"trim({ref})"))
            ok.append(f"TRY_CAST(trim({ref}) AS DECIMAL(38,9)) < 100000000000 AND TRY_CAST(trim({ref}) AS DECIMAL(38,9)) > -100000000000")
        else:
            casts.append(f"{ref} AS {name}")
    return f"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM trade_lines),
d AS (SELECT *, list_transform(regexp_extract_all(t, '({field})', 1),
                               lambda x: replace(x[2:length(x) - 1], '""', '"')) AS f
      FROM l WHERE line_no <> 1 AND t <> '{HEADER.replace("'", "''")}' AND t <> '')
SELECT file_name, line_no, {", ".join(casts)}, ({" AND ".join(ok)}) AS ok FROM d
"""


LOAD_TRADES_CSV_PARSED_SQL = _load_sql()
LOAD_TRADES_CSV_SQL = (
    "SELECT file_name, line_no, " + ", ".join(
        f"CAST({n} AS DECIMAL(20,9)) AS {n}" if n in DECIMAL_NAMES else n for n in TRADE_NAMES
    ) + f" FROM ({LOAD_TRADES_CSV_PARSED_SQL}) WHERE ok"
)
