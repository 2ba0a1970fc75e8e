"""Pieces shared by the ``*_sql`` modules.

Each of those states in DuckDB SQL, as plainly as possible, what the jobs beside it return. The
input tables are views under their own names. The tests compare the jobs with these statements.
"""

from collections.abc import Iterable

from hearthline.schema import ANNUAL_COLUMNS, INDICATORS, MEASURES


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Repeat a template with ``{0}`` replaced by each name."""
    return separator.join(template.format(name) for name in names)


def strip_whitespace(text: str) -> str:
    """Text without white space at its ends."""
    return rf"regexp_replace({text}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def is_number(text: str) -> str:
    """Whether text is a decimal or scientific literal."""
    return rf"regexp_full_match({strip_whitespace(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def number(text: str) -> str:
    """The number that text spells, else null."""
    return f"CASE WHEN {is_number(text)} THEN TRY_CAST({strip_whitespace(text)} AS DOUBLE) END"


def known(value: str) -> str:
    """A double with NaN as null."""
    return f"if(isnan({value}), NULL, {value})"


def month_start(date: str) -> str:
    """The first day of a date's month."""
    return f"date_trunc('month', {date})::DATE"


def extract_state(county_name: str) -> str:
    """The state that ends a ``County, State`` name."""
    return strip_whitespace(f"string_split({county_name}, ',')[-1]")


def weighted_mean(value: str, weight: str) -> str:
    """The weighted mean over the rows that have the value."""
    return f"sum({value} * {weight}) / nullif(sum({weight}) FILTER ({value} IS NOT NULL), 0)"


def has_variation(value: str, other: str) -> str:
    """Whether a value takes two values among the rows that also have the other."""
    return f"count(DISTINCT {value}) FILTER ({other} IS NOT NULL) > 1"


def correlation(x: str, y: str) -> str:
    """Pearson's coefficient, null unless both sides vary."""
    return f"CASE WHEN {has_variation(x, y)} AND {has_variation(y, x)} THEN corr({x}, {y}) END"


def forward_fill_annual_columns(entity: str) -> str:
    """The six annual columns, each with the entity's latest value so far."""
    fill = (
        f"last({{0}} IGNORE NULLS) OVER (PARTITION BY {entity} ORDER BY date) AS {{0}}"
    )
    return format_each(fill, ANNUAL_COLUMNS)


IN_STUDY_PERIOD = "year(date) BETWEEN 2010 AND 2024"
HAS_INDICATORS = format_each("{0} IS NOT NULL", INDICATORS, " AND ")
HAS_ANNUAL_COLUMNS = format_each("{0} IS NOT NULL", ANNUAL_COLUMNS, " AND ")

REGION_MONTHS = f"""
SELECT regionid, {month_start("strptime(heading, 'm_%Y_%m_%d')")} AS date,
       sizerank, regionname, regiontype, statename, division, {known("cell")} AS zhvi
FROM (FROM home_values UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^m_'))))
LEFT JOIN state_divisions ON statename = state_abbr
"""

METRO_MONTHS = f"""
SELECT *, statename AS state_abbr FROM ({REGION_MONTHS})
WHERE regiontype = 'msa' AND division IS NOT NULL
"""

METROS = """
SELECT regionid, division FROM home_values JOIN state_divisions ON statename = state_abbr
WHERE regiontype = 'msa'
"""

PANEL_ROWS = f"""
SELECT row_id, market_id, division, obs_date AS date, {format_each(known("{0}") + " AS {0}", MEASURES)}
FROM market_panel
"""

DEDUPLICATED_PANEL_ROWS = f"""
SELECT * FROM ({PANEL_ROWS}) QUALIFY row_id = min(row_id) OVER (PARTITION BY market_id, date)
"""

STUDY_ROWS = f"SELECT * FROM ({DEDUPLICATED_PANEL_ROWS}) WHERE {IN_STUDY_PERIOD}"

MODEL_ROWS = f"""
WITH complete AS (SELECT * FROM ({DEDUPLICATED_PANEL_ROWS}) WHERE {HAS_INDICATORS}),
calendar AS (SELECT list(DISTINCT date ORDER BY date) AS dates FROM complete)
SELECT *, if(date < split_date, 'train', 'test') AS subset
FROM (
    SELECT *, (SELECT dates[floor(0.8 * len(dates))::INT + 1] FROM calendar) AS split_date,
           date_diff('month', (SELECT dates[1] FROM calendar), date)::INT AS time_index
    FROM complete
)
"""

VALID_UPDATES = f"""
SELECT DISTINCT update_id, regionid, {month_start("period_end")} AS date,
       {known("zhvi")} AS zhvi, published_at
FROM value_updates WHERE regionid IS NOT NULL AND period_end IS NOT NULL
"""

LATEST_UPDATES = f"""
SELECT regionid, date, update_id, published_at, zhvi FROM ({VALID_UPDATES})
QUALIFY row_number() OVER (
    PARTITION BY regionid, date ORDER BY published_at DESC, update_id DESC) = 1
"""
