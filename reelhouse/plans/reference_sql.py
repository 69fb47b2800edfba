"""Reference SQL fragments (DuckDB dialect) used to state what the catalog jobs return.

The jobs themselves are DataFrame plans; these texts restate the same rules in plain
SQL over the raw tables so tests can compare the two on any table folder.  Each job
module holds its own complete statement next to its code, built from these pieces.
"""

# Newest row per id: greatest exported_at, ties to the greatest source_file.
CATALOG = """catalog AS (
  SELECT * FROM title_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, source_file DESC) = 1
)"""

# Plain decimal text after trimming spaces: optional sign, digits, optional fraction.
DECIMAL_RE = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def number(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), {DECIMAL_RE}) THEN CAST(trim({col}) AS DOUBLE) END"


def truncated(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), {DECIMAL_RE}) "
        f"THEN TRY_CAST(trunc(CAST(trim({col}) AS DOUBLE)) AS INTEGER) END"
    )


MIN_AGE = (
    "CASE age_certification WHEN 'R' THEN 18 WHEN 'TV-MA' THEN 18 WHEN 'PG-14' THEN 14 "
    "WHEN 'PG-13' THEN 13 WHEN 'TV-Y' THEN 7 ELSE 19 END"
)

# The catalog with its typed feature columns.
FEATURES = f"""{CATALOG},
feat AS (
  SELECT *, {number('imdb_score')} AS score, {truncated('release_year')} AS year,
         {truncated('runtime')} AS minutes, {MIN_AGE} AS min_age
  FROM catalog
)"""

WELL_FORMED = "(starts_with({c}, '[') AND ends_with({c}, ']'))"


def lenient(col: str) -> str:
    return (
        f"CASE WHEN starts_with({col}, '[') THEN string_split(replace(regexp_replace({col}, "
        f"'^[\\[\\]]+|[\\[\\]]+$', '', 'g'), '''', ''), ', ') WHEN {col} IS NOT NULL THEN [{col}] END"
    )


def compact(col: str) -> str:
    wf = WELL_FORMED.format(c=col)
    return f"CASE WHEN {wf} THEN string_split(translate({col}, '[]'' ', ''), ',') END"


WHITESPACE_RE = (
    r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def words(col: str) -> str:
    wf = WELL_FORMED.format(c=col)
    return (
        f"CASE WHEN {wf} THEN list_transform(regexp_split_to_array({col}, '[{WHITESPACE_RE}]+'), "
        f"lambda w: translate(w, '[]'',', '')) END"
    )


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^[{WHITESPACE_RE}]+|[{WHITESPACE_RE}]+$', '', 'g')"
