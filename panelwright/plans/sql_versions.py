"""Plain-SQL statements of what the main jobs compute, for DuckDB.

They restate the rules of :mod:`panelwright.functions.parse` and the plans
in another engine, so tests can compare the Spark jobs with an independent
formulation over the same tables (registered as views under their names).
Each constant is one ``SELECT``.
"""

from __future__ import annotations

from panelwright.functions.parse import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUMBER = r"\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*"
_INTEGER = r"\s*[+-]?[0-9]+\s*"
# Cell shapes of each accepted date format, matching Spark's strict parsing.
_SHAPES = {
    "%Y-%m-%d": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "%Y%m%d": "[0-9]{8}",
    "%m/%d/%Y": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "%d/%m/%Y": "[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "%-d/%-m/%Y": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
}
_MONTH_FIRST = ("%Y-%m-%d", "%Y%m%d", "%m/%d/%Y")
_DAY_FIRST = ("%d/%m/%Y", "%-d/%-m/%Y", "%Y-%m-%d", "%Y%m%d")


def _q(col: str) -> str:
    table, _, name = col.rpartition(".")
    return (table + "." if table else "") + '"' + name + '"'


def _tok(col: str) -> str:
    return f"(CASE WHEN {_q(col)} IN ({_TOKENS}) THEN NULL ELSE {_q(col)} END)"


def _num(col: str) -> str:
    c = _tok(col)
    return f"(CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def _int(col: str) -> str:
    c = _tok(col)
    return f"(CASE WHEN regexp_full_match({c}, '{_INTEGER}') THEN TRY_CAST(trim({c}) AS BIGINT) END)"


def _date(col: str, formats) -> str:
    c = _tok(col)
    tries = ", ".join(
        f"CASE WHEN regexp_full_match({c}, '{_SHAPES[f]}') THEN CAST(try_strptime({c}, '{f}') AS DATE) END"
        for f in formats
    )
    return f"coalesce({tries})"


def _strip(col: str) -> str:
    return f"regexp_replace({_tok(col)}, '^\\s+|\\s+$', '', 'g')"


SECURITY_LINES_SQL = f"""
SELECT line_no, delivered,
  TRY_CAST(trunc({_num('PERMNO')}) AS BIGINT) AS stock_id,
  {_date('MthCalDt', _MONTH_FIRST)} AS date,
  {_num('MthRet')} AS stock_return,
  {_num('sprtrn')} AS mkt_return,
  abs({_num('MthPrc')}) AS price,
  {_int('PERMCO')} AS firm_id, {_tok('CUSIP')} AS CUSIP, {_tok('HdrCUSIP')} AS hdr_CUSIP,
  {_tok('Ticker')} AS ticker, {_tok('TradingSymbol')} AS TradingSymbol, {_tok('PrimaryExch')} AS PrimaryExch,
  {_tok('SICCD')} AS SICCD, {_int('NAICS')} AS NAICS, {_int('ShrOut')} AS ShrOut
FROM security_months
"""

SECURITY_MONTHS_TYPED_SQL = f"""
SELECT line_no, delivered, stock_id, date, stock_return, mkt_return, price FROM ({SECURITY_LINES_SQL})
"""

_SECURITY_DEDUP = f"""
SELECT * FROM ({SECURITY_LINES_SQL})
WHERE stock_id IS NOT NULL AND date IS NOT NULL AND stock_return IS NOT NULL AND stock_return > -1
QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY line_no DESC) = 1
"""

CLEAN_SECURITY_RETURNS_SQL = f"""
SELECT stock_id, firm_id, CUSIP, hdr_CUSIP, ticker, TradingSymbol, PrimaryExch, SICCD, NAICS,
       date, stock_return, mkt_return, price, ShrOut
FROM ({_SECURITY_DEDUP})
QUALIFY count(*) OVER (PARTITION BY stock_id) >= 24
"""

SECURITY_HISTORY_COUNTS_SQL = f"""
SELECT stock_id, count(*)::BIGINT AS n_obs, min(date) AS first_date, max(date) AS last_date,
       count(*) >= 24 AS eligible
FROM ({_SECURITY_DEDUP}) GROUP BY stock_id
"""

SECURITY_DUPLICATE_KEYS_SQL = f"""
SELECT stock_id, date, count(*)::BIGINT AS n_lines, max(line_no) AS winner_line_no,
       arg_max_null(stock_return, line_no) AS winner_return, count(DISTINCT stock_return)::BIGINT AS n_returns
FROM ({SECURITY_LINES_SQL})
WHERE stock_id IS NOT NULL AND date IS NOT NULL AND stock_return IS NOT NULL AND stock_return > -1
GROUP BY stock_id, date HAVING count(*) >= 2
"""

STOCK_CROSS_SECTION_STATS_SQL = f"""
SELECT date, count(*)::BIGINT AS n_stocks, avg(stock_return) AS mean_return,
       stddev_samp(stock_return) AS return_dispersion, count_if(stock_return > 0)::BIGINT AS n_positive
FROM ({CLEAN_SECURITY_RETURNS_SQL}) WHERE isfinite(stock_return) GROUP BY date
"""

SECURITY_REJECTS_SQL = f"""
WITH lines AS (
  SELECT l.*, s.PERMNO AS raw_permno, s.MthCalDt AS raw_date, s.MthRet AS raw_return
  FROM ({SECURITY_LINES_SQL}) l JOIN security_months s USING (line_no)),
winners AS (
  SELECT line_no, count(*) OVER (PARTITION BY stock_id) >= 24 AS eligible FROM ({_SECURITY_DEDUP}))
SELECT line_no,
  CASE WHEN stock_id IS NULL THEN 'missing_stock_id' WHEN date IS NULL THEN 'missing_date'
       WHEN stock_return IS NULL THEN 'missing_return' WHEN stock_return <= -1 THEN 'return_floor'
       WHEN w.eligible IS NULL THEN 'superseded' WHEN NOT w.eligible THEN 'short_history' END AS reason,
  raw_permno, raw_date, raw_return
FROM lines LEFT JOIN winners w USING (line_no)
WHERE reason IS NOT NULL
"""

_FACTOR_LINES = f"""
SELECT line_no, location, weighting, name AS factor_name,
  {_date('date', _MONTH_FIRST)} AS date, {_num('ret')} AS "return", {_num('n_stocks')} AS n_stocks
FROM factor_returns
"""

FACTOR_RETURNS_CLEAN_SQL = f"""
SELECT factor_name, date, "return", n_stocks FROM ({_FACTOR_LINES})
WHERE location = 'usa' AND weighting = 'vw_cap'
  AND date IS NOT NULL AND factor_name IS NOT NULL AND "return" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY factor_name, date ORDER BY line_no DESC) = 1
"""

FACTOR_CALENDAR_SQL = f"""
SELECT date, row_number() OVER (ORDER BY date)::BIGINT AS t
FROM (SELECT DISTINCT date FROM ({FACTOR_RETURNS_CLEAN_SQL}))
"""

FACTOR_CROSS_SECTION_STATS_SQL = f"""
SELECT date, count(*)::BIGINT AS n_factors, avg("return") AS mean_return,
       CASE WHEN bool_and(isfinite("return")) THEN stddev_samp("return") END AS return_dispersion,
       count_if("return" > 0)::BIGINT AS n_positive
FROM ({FACTOR_RETURNS_CLEAN_SQL}) GROUP BY date
"""


def _regime_sql(panel: str, entity: str, value: str) -> str:
    return f"""
WITH p AS (SELECT {entity} AS entity, date, {value} AS v FROM ({panel})),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS t FROM (SELECT DISTINCT date FROM p)),
x AS (SELECT p.*, cal.t, CASE WHEN isfinite(v) THEN v END AS fv FROM p JOIN cal USING (date)),
w AS (
  SELECT *,
    CASE WHEN count(fv) OVER w3 = 3 THEN avg(fv) OVER w3 END AS m3,
    CASE WHEN count(fv) OVER w12 = 12 THEN avg(fv) OVER w12 END AS m12,
    CASE WHEN count(fv) OVER w12 = 12 THEN stddev_samp(fv) OVER w12 END AS s12
  FROM x
  WINDOW w3 AS (PARTITION BY entity ORDER BY t RANGE BETWEEN 2 PRECEDING AND CURRENT ROW),
         w12 AS (PARTITION BY entity ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)),
d AS (
  SELECT date, t, avg(m3) AS f1, avg(m12) AS f2, avg(s12) AS f3,
    avg(CASE WHEN s12 <> 0 THEN m12 / s12 END) AS f4,
    CASE WHEN bool_and(isfinite(v)) THEN stddev_samp(v) END AS f5,
    count_if(m3 > 0)::BIGINT AS f7, count_if(m12 > 0)::BIGINT AS f8
  FROM w GROUP BY date, t),
s AS (
  SELECT *, CASE WHEN count(f5) OVER r = 12 THEN avg(f5) OVER r END AS f6
  FROM d WINDOW r AS (ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT date, f1 AS factor_mean_return_3m, f2 AS factor_mean_return_12m, f3 AS factor_volatility_12m,
  f4 AS factor_sharpe_12m, f5 AS return_dispersion, f6 AS return_dispersion_12m,
  f7 AS number_positive_factors_3m, f8 AS number_positive_factors_12m
FROM s WHERE f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL AND f4 IS NOT NULL AND f6 IS NOT NULL
"""


FACTOR_REGIME_FEATURES_SQL = _regime_sql(FACTOR_RETURNS_CLEAN_SQL, "factor_name", '"return"')

# A stock's month is its last date in the month; infinite returns count as absent.
STOCK_REGIME_FEATURES_SQL = f"""
WITH m AS ({_regime_sql(
    f"SELECT stock_id, date_trunc('month', date)::DATE AS date, CASE WHEN isfinite(stock_return) THEN stock_return END AS r "
    f"FROM ({CLEAN_SECURITY_RETURNS_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY stock_id, date_trunc('month', date) ORDER BY date DESC) = 1",
    "stock_id", "r")}),
e AS (SELECT date_trunc('month', date)::DATE AS month, max(date) AS date FROM ({CLEAN_SECURITY_RETURNS_SQL}) GROUP BY 1)
SELECT e.date, m.* EXCLUDE (date) FROM m JOIN e ON e.month = m.date
"""

REGIME_PANEL_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS rows, min(date) AS first_date, max(date) AS last_date, 8::BIGINT AS features
FROM ({FACTOR_REGIME_FEATURES_SQL})
"""

SECURITY_PANEL_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS rows, count(DISTINCT stock_id)::BIGINT AS stocks,
       min(date) AS first_date, max(date) AS last_date
FROM ({CLEAN_SECURITY_RETURNS_SQL})
"""

# Candidate accounting items of the fundamentals file, by match key.
FUNDAMENTALS_ITEMS = (
    "fyear", "curcd", "indfmt", "costat", "at", "lt", "ceq", "seq", "sale", "revt", "cogs", "xsga",
    "oibdp", "ib", "ni", "che", "act", "lct", "invt", "rect", "ppent", "dltt", "dlc", "capx", "dvc",
    "xrd", "xint", "emp", "txdb", "mkvalt", "dvpsp_f",
)


def _item_name(raw: str) -> str:
    return raw.replace("_", "")


_FUND_LINES = (
    "SELECT line_no, "
    f"{_strip('cusip')} AS cusip, {_date('datadate', _DAY_FIRST)} AS date, "
    f"{_strip('tic')} AS ticker, {_strip('conm')} AS company_name, {_strip('gvkey')} AS gvkey, "
    + ", ".join(f'{_num(c)} AS "{_item_name(c)}"' for c in FUNDAMENTALS_ITEMS)
    + " FROM firm_fundamentals"
)

FUNDAMENTALS_TYPED_SQL = _FUND_LINES

_FUND_VALID = f"""
SELECT * FROM ({_FUND_LINES})
WHERE date IS NOT NULL AND cusip IS NOT NULL AND cusip <> '' AND lower(cusip) <> 'nan'
"""

FUNDAMENTALS_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{_item_name(c)}' AS column_name, "
    f"CAST(count_if(\"{_item_name(c)}\" IS NULL) AS DOUBLE) / nullif(count(*), 0) AS missing_share, "
    f"coalesce(CAST(count_if(\"{_item_name(c)}\" IS NULL) AS DOUBLE) / nullif(count(*), 0) <= 0.8, false) AS kept "
    f"FROM ({_FUND_VALID})"
    for c in FUNDAMENTALS_ITEMS
)

# Items the sparsity rule keeps on the bundled statement extracts.
FUNDAMENTALS_KEPT_ITEMS = (
    "fyear", "at", "lt", "ceq", "seq", "sale", "revt", "cogs", "xsga", "oibdp", "ib", "ni", "che",
    "act", "lct", "invt", "rect", "ppent", "dltt", "dlc", "capx", "dvc", "xrd", "xint", "emp", "txdb",
)

CLEAN_FUNDAMENTALS_SQL = f"""
SELECT cusip, date, ticker, company_name, gvkey, {", ".join('"' + c + '"' for c in FUNDAMENTALS_KEPT_ITEMS)}
FROM ({_FUND_VALID})
QUALIFY row_number() OVER (PARTITION BY cusip, date ORDER BY line_no DESC) = 1
"""

FUNDAMENTALS_DUPLICATE_KEYS_SQL = f"""
SELECT v.cusip, v.date, count(*)::BIGINT AS n_lines, max(v.line_no) AS winner_line_no,
       count(DISTINCT {_tok('f.indfmt')})::BIGINT AS n_formats, arg_max_null(v."at", v.line_no) AS winner_at
FROM ({_FUND_VALID}) v JOIN firm_fundamentals f USING (line_no)
GROUP BY v.cusip, v.date HAVING count(*) >= 2
"""

FUNDAMENTALS_PANEL_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS rows, count(DISTINCT cusip)::BIGINT AS firms, min(date) AS first_date,
       max(date) AS last_date, {len(FUNDAMENTALS_KEPT_ITEMS)}::BIGINT AS features
FROM ({CLEAN_FUNDAMENTALS_SQL})
"""

_CORE_PANEL = f"SELECT * FROM ({CLEAN_SECURITY_RETURNS_SQL})"

LATEST_SECURITY_SNAPSHOT_SQL = f"""
{_CORE_PANEL} QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY date DESC) = 1
"""

SECURITY_MARKET_CAP_SQL = f"""
SELECT stock_id, date, price, ShrOut, price * ShrOut AS market_cap FROM ({CLEAN_SECURITY_RETURNS_SQL})
"""

MARKET_ADJUSTED_RETURNS_SQL = f"""
SELECT stock_id, date, stock_return, mkt_return, stock_return - mkt_return AS excess_return
FROM ({CLEAN_SECURITY_RETURNS_SQL})
"""

SCREENED_SECURITY_PANEL_SQL = f"""
{_CORE_PANEL} WHERE date BETWEEN DATE '1970-01-01' AND DATE '2024-12-31' AND price >= 5.0
"""

STOCK_HISTORY_GAPS_SQL = f"""
SELECT stock_id, min(date) AS first_date, max(date) AS last_date,
  (year(max(date)) * 12 + month(max(date)) - year(min(date)) * 12 - month(min(date)) + 1)::BIGINT AS months_spanned,
  count(DISTINCT year(date) * 12 + month(date))::BIGINT AS months_present,
  (year(max(date)) * 12 + month(max(date)) - year(min(date)) * 12 - month(min(date)) + 1
    - count(DISTINCT year(date) * 12 + month(date)))::BIGINT AS missing_months
FROM ({CLEAN_SECURITY_RETURNS_SQL}) GROUP BY stock_id
"""

NEXT_MONTH_RETURN_SQL = f"""
WITH p AS (SELECT stock_id, date, stock_return FROM ({CLEAN_SECURITY_RETURNS_SQL})),
f AS (SELECT stock_id, date_trunc('month', date) AS m, min(date) AS next_date,
             arg_min(stock_return, date) AS next_return FROM p GROUP BY stock_id, m)
SELECT p.stock_id, p.date, p.stock_return, f.next_date, f.next_return
FROM p LEFT JOIN f ON f.stock_id = p.stock_id AND f.m = date_trunc('month', p.date) + INTERVAL 1 MONTH
"""

MONTHLY_COVERAGE_REPORT_SQL = f"""
WITH l AS (SELECT date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS raw_lines,
             count_if(stock_id IS NOT NULL AND stock_return IS NOT NULL AND stock_return > -1)::BIGINT AS valid_lines
           FROM ({SECURITY_LINES_SQL}) WHERE date IS NOT NULL GROUP BY 1),
c AS (SELECT date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS clean_rows,
             count(DISTINCT stock_id)::BIGINT AS clean_stocks FROM ({CLEAN_SECURITY_RETURNS_SQL}) GROUP BY 1)
SELECT l.month, raw_lines, valid_lines, coalesce(clean_rows, 0)::BIGINT AS clean_rows,
       coalesce(clean_stocks, 0)::BIGINT AS clean_stocks
FROM l LEFT JOIN c USING (month)
"""

FACTOR_ROLLING_STATS_SQL = f"""
WITH p AS (SELECT factor_name, date, "return" AS v FROM ({FACTOR_RETURNS_CLEAN_SQL})),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS t FROM (SELECT DISTINCT date FROM p)),
x AS (SELECT p.*, cal.t, CASE WHEN isfinite(v) THEN v END AS fv FROM p JOIN cal USING (date)),
w AS (
  SELECT factor_name, date,
    CASE WHEN count(fv) OVER w3 = 3 THEN avg(fv) OVER w3 END AS mean_3m,
    CASE WHEN count(fv) OVER w12 = 12 THEN avg(fv) OVER w12 END AS mean_12m,
    CASE WHEN count(fv) OVER w12 = 12 THEN stddev_samp(fv) OVER w12 END AS vol_12m
  FROM x
  WINDOW w3 AS (PARTITION BY factor_name ORDER BY t RANGE BETWEEN 2 PRECEDING AND CURRENT ROW),
         w12 AS (PARTITION BY factor_name ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT factor_name, date, mean_3m, mean_12m, vol_12m,
       CASE WHEN vol_12m <> 0 THEN mean_12m / vol_12m END AS sharpe_12m
FROM w
"""

FACTOR_CALENDAR_GRID_SQL = f"""
WITH c AS ({FACTOR_RETURNS_CLEAN_SQL}), cal AS ({FACTOR_CALENDAR_SQL}),
g AS (SELECT factor_name, unnest(range(1, (SELECT max(t) FROM cal) + 1))::BIGINT AS t
      FROM (SELECT DISTINCT factor_name FROM c))
SELECT g.factor_name, cal.date, g.t, c."return"
FROM g JOIN cal USING (t) LEFT JOIN c ON c.factor_name = g.factor_name AND c.date = cal.date
"""

_ALL_SERIES_CLEAN = f"""
SELECT * FROM ({_FACTOR_LINES})
WHERE date IS NOT NULL AND factor_name IS NOT NULL AND "return" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location, weighting, factor_name, date ORDER BY line_no DESC) = 1
"""

FACTOR_REJECTS_SQL = f"""
WITH l AS (SELECT f.*, r.date AS raw_date, r.ret AS raw_ret FROM ({_FACTOR_LINES}) f JOIN factor_returns r USING (line_no)),
w AS (SELECT line_no FROM ({_ALL_SERIES_CLEAN}))
SELECT line_no,
  CASE WHEN date IS NULL THEN 'missing_date' WHEN factor_name IS NULL THEN 'missing_name'
       WHEN "return" IS NULL THEN 'missing_return' WHEN w.line_no IS NULL THEN 'superseded' END AS reason,
  location, weighting, factor_name AS name, raw_date, raw_ret
FROM l LEFT JOIN w USING (line_no) WHERE reason IS NOT NULL
"""

FACTOR_RETURN_REVISIONS_SQL = f"""
SELECT location, weighting, factor_name AS name, date, count(*)::BIGINT AS n_lines,
  arg_min_null("return", line_no) AS first_ret, arg_max_null("return", line_no) AS last_ret,
  arg_min_null("return", line_no) IS DISTINCT FROM arg_max_null("return", line_no) AS revised
FROM ({_FACTOR_LINES}) WHERE date IS NOT NULL AND factor_name IS NOT NULL AND "return" IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

FACTOR_NAME_VARIANTS_SQL = r"""
WITH n AS (SELECT location, weighting, name, count(*)::BIGINT AS n_lines,
                  lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS folded_name
           FROM factor_returns WHERE name IS NOT NULL GROUP BY ALL)
SELECT location, weighting, folded_name, name, n_lines FROM n
QUALIFY count(*) OVER (PARTITION BY location, weighting, folded_name) > 1
"""

FACTOR_SERIES_COVERAGE_SQL = f"""
WITH c AS (SELECT location, weighting, factor_name, date FROM ({_ALL_SERIES_CLEAN})),
cal AS (SELECT location, weighting, date, row_number() OVER (PARTITION BY location, weighting ORDER BY date) AS t
        FROM (SELECT DISTINCT location, weighting, date FROM c))
SELECT location, weighting, factor_name AS name, min(date) AS first_date, max(date) AS last_date,
  count(*)::BIGINT AS n_dates, (max(t) - min(t) + 1)::BIGINT AS calendar_dates,
  (max(t) - min(t) + 1 - count(*))::BIGINT AS missing_dates
FROM c JOIN cal USING (location, weighting, date) GROUP BY ALL
"""

LATEST_FUNDAMENTALS_SQL = f"""
SELECT * FROM ({CLEAN_FUNDAMENTALS_SQL}) QUALIFY row_number() OVER (PARTITION BY cusip ORDER BY date DESC) = 1
"""

FUNDAMENTALS_REJECTS_SQL = f"""
WITH l AS (SELECT v.line_no, v.cusip, v.date, f.cusip AS raw_cusip, f.datadate AS raw_date
           FROM ({_FUND_LINES}) v JOIN firm_fundamentals f USING (line_no)),
w AS (SELECT line_no FROM ({_FUND_VALID}) QUALIFY row_number() OVER (PARTITION BY cusip, date ORDER BY line_no DESC) = 1)
SELECT line_no,
  CASE WHEN date IS NULL THEN 'missing_date'
       WHEN cusip IS NULL OR cusip = '' OR lower(cusip) = 'nan' THEN 'missing_cusip'
       WHEN w.line_no IS NULL THEN 'superseded' END AS reason,
  raw_cusip, raw_date
FROM l LEFT JOIN w USING (line_no) WHERE reason IS NOT NULL
"""

FUNDAMENTALS_MISSING_BY_YEAR_SQL = " UNION ALL ".join(
    f"SELECT '{_item_name(c)}' AS column_name, year(date)::INTEGER AS year, count(*)::BIGINT AS lines, "
    f"CAST(count_if(\"{_item_name(c)}\" IS NULL) AS DOUBLE) / count(*) AS missing_share "
    f"FROM ({_FUND_VALID}) GROUP BY year(date)"
    for c in FUNDAMENTALS_ITEMS
)

RETURNS_WITH_REGIME_SQL = f"""
WITH r AS (SELECT *, date_trunc('month', date) AS m FROM ({FACTOR_REGIME_FEATURES_SQL})
           QUALIFY row_number() OVER (PARTITION BY date_trunc('month', date) ORDER BY date DESC) = 1)
SELECT p.stock_id, p.date, p.stock_return, r.factor_mean_return_3m, r.factor_mean_return_12m,
  r.factor_volatility_12m, r.factor_sharpe_12m, r.return_dispersion, r.return_dispersion_12m,
  r.number_positive_factors_3m, r.number_positive_factors_12m
FROM ({CLEAN_SECURITY_RETURNS_SQL}) p LEFT JOIN r ON r.m = date_trunc('month', p.date)
"""

_KEPT = ", ".join('"' + c + '"' for c in FUNDAMENTALS_KEPT_ITEMS)
_KEPT_F = ", ".join('f."' + c + '"' for c in FUNDAMENTALS_KEPT_ITEMS)

RETURNS_WITH_FUNDAMENTALS_SQL = f"""
WITH p AS (SELECT stock_id, date, stock_return, regexp_replace(CUSIP, '^\\s+|\\s+$', '', 'g') AS c8
           FROM ({CLEAN_SECURITY_RETURNS_SQL})),
f AS (SELECT cusip, date AS fund_date, {_KEPT}, substr(cusip, 1, 8) AS c8 FROM ({CLEAN_FUNDAMENTALS_SQL})),
m AS (SELECT p.stock_id, p.date, f.cusip, f.fund_date, {_KEPT_F}
      FROM p JOIN f ON f.c8 = p.c8 AND f.fund_date <= p.date
      QUALIFY row_number() OVER (PARTITION BY p.stock_id, p.date ORDER BY f.fund_date DESC, f.cusip DESC) = 1)
SELECT p.stock_id, p.date, p.stock_return, m.cusip, m.fund_date, {", ".join('m."' + c + '"' for c in FUNDAMENTALS_KEPT_ITEMS)}
FROM p LEFT JOIN m USING (stock_id, date)
"""

SECURITY_FIRM_LINKS_SQL = f"""
WITH p AS (SELECT stock_id, date, regexp_replace(CUSIP, '^\\s+|\\s+$', '', 'g') AS c8
           FROM ({CLEAN_SECURITY_RETURNS_SQL}) WHERE CUSIP IS NOT NULL),
s AS (SELECT stock_id, c8, count(*)::BIGINT AS n_months, min(date) AS first_date, max(date) AS last_date
      FROM p GROUP BY ALL),
f AS (SELECT cusip, substr(cusip, 1, 8) AS c8, arg_max(gvkey, CASE WHEN gvkey IS NOT NULL THEN date END) AS gvkey
      FROM ({CLEAN_FUNDAMENTALS_SQL}) GROUP BY cusip)
SELECT s.stock_id, f.cusip, f.gvkey, s.n_months, s.first_date, s.last_date FROM s JOIN f USING (c8)
"""

DATE_FORMAT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, fmt AS format, count(*)::BIGINT AS n_cells FROM ("
    f"SELECT CASE WHEN {_tok(col)} IS NULL THEN 'missing' "
    + " ".join(
        f"WHEN CASE WHEN regexp_full_match({_tok(col)}, '{_SHAPES[f]}') THEN try_strptime({_tok(col)}, '{f}') END IS NOT NULL THEN '{label}'"
        for f, label in formats
    )
    + f" ELSE 'unreadable' END AS fmt FROM {table}) GROUP BY fmt"
    for table, col, formats in (
        ("security_months", "MthCalDt", (("%Y-%m-%d", "yyyy-MM-dd"), ("%Y%m%d", "yyyyMMdd"), ("%m/%d/%Y", "M/d/yyyy"))),
        ("firm_fundamentals", "datadate", (("%d/%m/%Y", "dd/MM/yyyy"), ("%-d/%-m/%Y", "d/M/yyyy"), ("%Y-%m-%d", "yyyy-MM-dd"), ("%Y%m%d", "yyyyMMdd"))),
        ("factor_returns", "date", (("%Y-%m-%d", "yyyy-MM-dd"), ("%Y%m%d", "yyyyMMdd"), ("%m/%d/%Y", "M/d/yyyy"))),
    )
)


def _regime_by_sql(panel: str, entity: str, value: str, by: tuple[str, ...]) -> str:
    part = ", ".join(by)
    sel = ", ".join(f"{c}" for c in by)
    return f"""
WITH p AS (SELECT {sel}, {entity} AS entity, date, {value} AS v FROM ({panel})),
cal AS (SELECT {sel}, date, row_number() OVER (PARTITION BY {part} ORDER BY date) AS t
        FROM (SELECT DISTINCT {sel}, date FROM p)),
x AS (SELECT p.*, cal.t, CASE WHEN isfinite(v) THEN v END AS fv FROM p JOIN cal USING ({part}, date)),
w AS (
  SELECT *,
    CASE WHEN count(fv) OVER w3 = 3 THEN avg(fv) OVER w3 END AS m3,
    CASE WHEN count(fv) OVER w12 = 12 THEN avg(fv) OVER w12 END AS m12,
    CASE WHEN count(fv) OVER w12 = 12 THEN stddev_samp(fv) OVER w12 END AS s12
  FROM x
  WINDOW w3 AS (PARTITION BY {part}, entity ORDER BY t RANGE BETWEEN 2 PRECEDING AND CURRENT ROW),
         w12 AS (PARTITION BY {part}, entity ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)),
d AS (
  SELECT {sel}, date, t, avg(m3) AS f1, avg(m12) AS f2, avg(s12) AS f3,
    avg(CASE WHEN s12 <> 0 THEN m12 / s12 END) AS f4,
    CASE WHEN bool_and(isfinite(v)) THEN stddev_samp(v) END AS f5,
    count_if(m3 > 0)::BIGINT AS f7, count_if(m12 > 0)::BIGINT AS f8
  FROM w GROUP BY {sel}, date, t),
s AS (
  SELECT *, CASE WHEN count(f5) OVER r = 12 THEN avg(f5) OVER r END AS f6
  FROM d WINDOW r AS (PARTITION BY {part} ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT {sel}, date, f1 AS factor_mean_return_3m, f2 AS factor_mean_return_12m, f3 AS factor_volatility_12m,
  f4 AS factor_sharpe_12m, f5 AS return_dispersion, f6 AS return_dispersion_12m,
  f7 AS number_positive_factors_3m, f8 AS number_positive_factors_12m
FROM s WHERE f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL AND f4 IS NOT NULL AND f6 IS NOT NULL
"""


REGIME_BY_SERIES_SQL = _regime_by_sql(
    f'SELECT location, weighting, factor_name, date, "return" FROM ({_ALL_SERIES_CLEAN})',
    "factor_name", '"return"', ("location", "weighting"),
)

# Each row's window: its own return, then the last return of each earlier month.
STOCK_ROLLING_FEATURES_SQL = f"""
WITH p AS (SELECT stock_id, date, date_trunc('month', date) AS m, stock_return AS v FROM ({CLEAN_SECURITY_RETURNS_SQL})),
cal AS (SELECT m, row_number() OVER (ORDER BY m) AS t FROM (SELECT DISTINCT m FROM p)),
x AS (SELECT stock_id, date, t, v FROM p JOIN cal USING (m)),
l AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY stock_id, t ORDER BY date DESC) = 1),
w AS (SELECT stock_id, date, t, t AS u, v FROM x
      UNION ALL SELECT x.stock_id, x.date, x.t, l.t, l.v FROM x JOIN l
        ON l.stock_id = x.stock_id AND l.t BETWEEN x.t - 11 AND x.t - 1),
s AS (SELECT stock_id, date,
        CASE WHEN count(CASE WHEN u > t - 3 AND isfinite(v) THEN 1 END) = 3 THEN avg(CASE WHEN u > t - 3 THEN v END) END AS mean_3m,
        CASE WHEN count_if(isfinite(v)) = 12 THEN avg(v) END AS mean_12m,
        CASE WHEN count_if(isfinite(v)) = 12 THEN
          CASE WHEN min(v) = max(v) THEN 0 ELSE stddev_samp(CASE WHEN isfinite(v) THEN v END) END END AS vol_12m
      FROM w GROUP BY stock_id, date)
SELECT stock_id, date, mean_3m, mean_12m, vol_12m, CASE WHEN vol_12m <> 0 THEN mean_12m / vol_12m END AS sharpe_12m
FROM s
"""

SECURITY_RETURN_CHANGES_SQL = f"""
WITH v AS (SELECT stock_id, date, line_no, delivered, stock_return, price FROM ({SECURITY_LINES_SQL})
           WHERE stock_id IS NOT NULL AND date IS NOT NULL AND stock_return IS NOT NULL AND stock_return > -1),
l AS (SELECT *, lag(stock_return) OVER w AS old_return, lag(price) OVER w AS old_price, lag(line_no) OVER w AS prev
      FROM v WINDOW w AS (PARTITION BY stock_id, date ORDER BY line_no))
SELECT stock_id, date, line_no, delivered, old_return, stock_return AS new_return, old_price, price AS new_price
FROM l WHERE prev IS NULL OR old_return IS DISTINCT FROM stock_return OR old_price IS DISTINCT FROM price
"""

DELIVERY_VALIDATION_COUNTS_SQL = f"""
SELECT CAST(delivered AS DATE) AS delivery_day, count(*)::BIGINT AS lines,
  count_if(stock_id IS NOT NULL AND date IS NOT NULL AND stock_return IS NOT NULL AND stock_return > -1)::BIGINT AS valid_lines,
  count(DISTINCT CASE WHEN stock_id IS NOT NULL AND date IS NOT NULL AND stock_return IS NOT NULL
                       AND stock_return > -1 THEN stock_id END)::BIGINT AS stocks
FROM ({SECURITY_LINES_SQL}) GROUP BY 1
"""

INCREMENTAL_SECURITY_RETURNS_SQL = CLEAN_SECURITY_RETURNS_SQL
INCREMENTAL_FUNDAMENTALS_SQL = CLEAN_FUNDAMENTALS_SQL
INCREMENTAL_FACTOR_REGIME_SQL = FACTOR_REGIME_FEATURES_SQL

FACTOR_MEAN_RETURN_3M_SQL = f"SELECT date, factor_mean_return_3m FROM ({FACTOR_REGIME_FEATURES_SQL})"
FACTOR_MEAN_RETURN_12M_SQL = f"SELECT date, factor_mean_return_12m FROM ({FACTOR_REGIME_FEATURES_SQL})"
FACTOR_VOLATILITY_12M_SQL = f"SELECT date, factor_volatility_12m FROM ({FACTOR_REGIME_FEATURES_SQL})"
FACTOR_SHARPE_12M_SQL = f"SELECT date, factor_sharpe_12m FROM ({FACTOR_REGIME_FEATURES_SQL})"
RETURN_DISPERSION_SQL = f"SELECT date, return_dispersion FROM ({FACTOR_REGIME_FEATURES_SQL})"
RETURN_DISPERSION_12M_SQL = f"SELECT date, return_dispersion_12m FROM ({FACTOR_REGIME_FEATURES_SQL})"
NUMBER_POSITIVE_FACTORS_3M_SQL = f"SELECT date, number_positive_factors_3m FROM ({FACTOR_REGIME_FEATURES_SQL})"
NUMBER_POSITIVE_FACTORS_12M_SQL = f"SELECT date, number_positive_factors_12m FROM ({FACTOR_REGIME_FEATURES_SQL})"


FACTOR_REGIME_FEATURES_LAGGED_SQL = f"""
WITH c AS (SELECT date AS feature_date, lead(date) OVER (ORDER BY date) AS date
           FROM (SELECT DISTINCT date FROM ({FACTOR_RETURNS_CLEAN_SQL})))
SELECT c.date, c.feature_date, f.* EXCLUDE (date)
FROM c JOIN ({FACTOR_REGIME_FEATURES_SQL}) f ON f.date = c.feature_date WHERE c.date IS NOT NULL
"""

STOCK_ROLLING_REGIME_JOIN_SQL = f"""
SELECT r.stock_id, r.date, r.stock_return, s.mean_3m, s.mean_12m, s.vol_12m, s.sharpe_12m,
       r.* EXCLUDE (stock_id, date, stock_return)
FROM ({RETURNS_WITH_REGIME_SQL}) r JOIN ({STOCK_ROLLING_FEATURES_SQL}) s USING (stock_id, date)
"""

_DELIVERED_ITEMS = [_item_name(c) for c in FUNDAMENTALS_ITEMS if c not in ("curcd", "indfmt", "costat")]

POINT_IN_TIME_DATASET_SQL = f"""
WITH l AS (SELECT s.stock_id, s.date, s.delivered AS known_at, s.stock_return,
                  regexp_replace({_tok("r.CUSIP")}, '^\\s+|\\s+$', '', 'g') AS c8
           FROM ({SECURITY_LINES_SQL}) s JOIN security_months r USING (line_no)
           WHERE s.stock_id IS NOT NULL AND s.date IS NOT NULL AND s.stock_return > -1
           QUALIFY row_number() OVER (PARTITION BY s.stock_id, s.date ORDER BY s.delivered, line_no) = 1),
h AS (SELECT *, count(*) OVER (PARTITION BY stock_id ORDER BY known_at
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n_history FROM l),
f AS (SELECT v.*, r.delivered FROM ({_FUND_VALID}) v JOIN firm_fundamentals r USING (line_no)),
m AS (SELECT h.stock_id, h.date AS month_date, f.* FROM h JOIN f
        ON substr(f.cusip, 1, 8) = h.c8 AND f.date <= h.date AND f.delivered <= h.known_at
      QUALIFY row_number() OVER (PARTITION BY h.stock_id, h.date ORDER BY f.date DESC, f.cusip DESC, f.line_no DESC) = 1)
SELECT h.stock_id, h.date, h.known_at, h.stock_return, h.n_history, m.cusip, m.date AS fund_date,
       {", ".join(f'm."{c}"' for c in _DELIVERED_ITEMS)}
FROM h LEFT JOIN m ON m.stock_id = h.stock_id AND m.month_date = h.date WHERE h.n_history >= 24
"""

_SIGNALS = ["stock_return", *[c for c in FUNDAMENTALS_KEPT_ITEMS if c != "fyear"]]

SIGNAL_RANK_CORRELATIONS_SQL = f"""
WITH r AS (SELECT f.*, n.next_return, date_trunc('month', date)::DATE AS month
           FROM ({RETURNS_WITH_FUNDAMENTALS_SQL}) f JOIN ({NEXT_MONTH_RETURN_SQL}) n USING (stock_id, date)
           QUALIFY row_number() OVER (PARTITION BY stock_id, date_trunc('month', date) ORDER BY date DESC) = 1),
p AS ({" UNION ALL ".join(f"""SELECT month, '{c}' AS signal, "{c}" AS x, next_return AS y FROM r
                              WHERE isfinite("{c}") AND isfinite(next_return)""" for c in _SIGNALS)}),
k AS (SELECT month, signal,
        rank() OVER (PARTITION BY month, signal ORDER BY x) + (count(*) OVER (PARTITION BY month, signal, x) - 1) / 2 AS rx,
        rank() OVER (PARTITION BY month, signal ORDER BY y) + (count(*) OVER (PARTITION BY month, signal, y) - 1) / 2 AS ry
      FROM p)
SELECT month, signal, count(*)::BIGINT AS n_stocks,
       CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS rank_correlation
FROM k GROUP BY month, signal HAVING count(*) >= 2
"""

STOCK_FACTOR_EXPOSURES_SQL = f"""
WITH s AS (SELECT stock_id, date_trunc('month', date) AS m, stock_return AS y FROM ({CLEAN_SECURITY_RETURNS_SQL})
           QUALIFY row_number() OVER (PARTITION BY stock_id, m ORDER BY date DESC) = 1),
f AS (SELECT factor_name, date_trunc('month', date) AS m, "return" AS x FROM ({FACTOR_RETURNS_CLEAN_SQL})
      QUALIFY row_number() OVER (PARTITION BY factor_name, m ORDER BY date DESC) = 1)
SELECT stock_id, factor_name, count(*)::BIGINT AS n_months,
  CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
  CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM s JOIN f USING (m) WHERE isfinite(x) AND isfinite(y) GROUP BY stock_id, factor_name HAVING count(*) >= 24
"""

LONG_SHORT_MOMENTUM_BACKTEST_SQL = f"""
WITH r AS (SELECT stock_id, year(date) * 12 + month(date) AS m, stock_return AS v FROM ({CLEAN_SECURITY_RETURNS_SQL})
           QUALIFY row_number() OVER (PARTITION BY stock_id, year(date) * 12 + month(date) ORDER BY date DESC) = 1),
g AS (SELECT a.stock_id, a.m, round(product(1 + b.v) - 1, 10) AS signal
      FROM r a JOIN r b ON b.stock_id = a.stock_id AND b.m BETWEEN a.m - 11 AND a.m - 1 AND isfinite(b.v)
      GROUP BY a.stock_id, a.m HAVING count(*) = 11),
k AS (SELECT stock_id, m + 1 AS m, row_number() OVER (PARTITION BY m ORDER BY signal, stock_id) AS i,
             count(*) OVER (PARTITION BY m) AS n, n // 5 AS k FROM g),
w AS (SELECT stock_id, m, k, CASE WHEN i > n - k THEN 1.0::DOUBLE / k ELSE -1.0::DOUBLE / k END AS w FROM k WHERE i > n - k OR i <= k),
l AS (SELECT w.m, max(k)::BIGINT AS n_per_leg, avg(v) FILTER (w > 0) AS a, avg(v) FILTER (w < 0) AS b
      FROM w JOIN r ON r.stock_id = w.stock_id AND r.m = w.m AND isfinite(v) GROUP BY w.m),
t AS (SELECT m, sum(abs(d)) AS turnover FROM (
        SELECT m, stock_id, sum(w) AS d FROM (SELECT m, stock_id, w FROM w UNION ALL SELECT m + 1, stock_id, -w FROM w)
        GROUP BY m, stock_id) GROUP BY m)
SELECT make_date((m - 1) // 12, (m - 1) % 12 + 1, 1) AS month, n_per_leg, a AS long_return, b AS short_return,
  a - b AS gross_return, turnover, a - b - 0.001 * turnover AS net_return_10bp,
  a - b - 0.0025 * turnover AS net_return_25bp, a - b - 0.005 * turnover AS net_return_50bp
FROM l JOIN t USING (m) WHERE a IS NOT NULL AND b IS NOT NULL
"""

SIZE_VALUE_FACTOR_RETURNS_SQL = f"""
WITH p AS (SELECT stock_id, year(date) * 12 + month(date) AS m, stock_return AS v, CASE WHEN price * ShrOut > 0 THEN price * ShrOut END AS cap,
             regexp_replace(CUSIP, '^\\s+|\\s+$', '', 'g') AS c8, PrimaryExch AS x FROM ({CLEAN_SECURITY_RETURNS_SQL})
           QUALIFY row_number() OVER (PARTITION BY stock_id, year(date) * 12 + month(date) ORDER BY date DESC) = 1),
b AS (SELECT substr(cusip, 1, 8) AS c8, year(date) AS y, ceq FROM ({CLEAN_FUNDAMENTALS_SQL})
      QUALIFY row_number() OVER (PARTITION BY substr(cusip, 1, 8), year(date) ORDER BY date DESC, cusip DESC) = 1),
s AS (SELECT j.stock_id, b.y + 1 AS y, j.cap, b.ceq / d.cap AS bm, j.x
      FROM p j JOIN p d ON d.stock_id = j.stock_id AND d.m = j.m - 6 JOIN b ON b.c8 = j.c8 AND j.m = (b.y + 1) * 12 + 6
      WHERE j.cap IS NOT NULL AND d.cap IS NOT NULL AND b.ceq > 0),
q AS (SELECT y, quantile_disc(cap, 0.5) AS q5, quantile_disc(bm, 0.3) AS q3, quantile_disc(bm, 0.7) AS q7 FROM s WHERE x = 'N' GROUP BY y),
g AS (SELECT stock_id, y, CASE WHEN cap <= q5 THEN 'small' ELSE 'big' END || '_'
        || CASE WHEN bm <= q3 THEN 'low' WHEN bm > q7 THEN 'high' ELSE 'neutral' END AS g FROM s JOIN q USING (y)),
r AS (SELECT a.m, g, sum(a.v * l.cap) / sum(l.cap) AS r
      FROM p a JOIN p l ON l.stock_id = a.stock_id AND l.m = a.m - 1 AND l.cap IS NOT NULL
      JOIN g ON g.stock_id = a.stock_id AND a.m BETWEEN g.y * 12 + 7 AND g.y * 12 + 18
      WHERE isfinite(a.v) GROUP BY a.m, g),
w AS (SELECT m, {", ".join(f"max(r) FILTER (g = '{s}_{v}') AS {s}_{v}" for s in ("small", "big") for v in ("low", "neutral", "high"))}
      FROM r GROUP BY m HAVING count(*) = 6)
SELECT make_date((m - 1) // 12, (m - 1) % 12 + 1, 1) AS month, COLUMNS(* EXCLUDE (m)),
  (small_low + small_neutral + small_high - big_low - big_neutral - big_high) / 3 AS smb,
  (small_high + big_high - small_low - big_low) / 2 AS hml
FROM w
"""

STOCK_LONG_TERM_RISK_SQL = f"""
WITH p AS (SELECT stock_id, date, date_trunc('month', date) AS m, stock_return AS v FROM ({CLEAN_SECURITY_RETURNS_SQL})
           QUALIFY row_number() OVER (PARTITION BY stock_id, date_trunc('month', date) ORDER BY date DESC) = 1),
cal AS (SELECT m, row_number() OVER (ORDER BY m) AS t FROM (SELECT DISTINCT m FROM p)),
x AS (SELECT stock_id, date, t, CASE WHEN isfinite(v) THEN v END AS v FROM p JOIN cal USING (m)),
s AS (SELECT stock_id, date, count(v) OVER w AS n, avg(v) OVER w AS mean,
        CASE WHEN min(v) OVER w = max(v) OVER w THEN 0 ELSE stddev_samp(v) OVER w END AS volatility
      FROM x WINDOW w AS (PARTITION BY stock_id ORDER BY t RANGE BETWEEN 59 PRECEDING AND CURRENT ROW))
SELECT stock_id, date, mean, volatility, CASE WHEN volatility <> 0 THEN mean / volatility END AS sharpe FROM s WHERE n = 60
"""

STOCK_RETURN_ARRAYS_SQL = f"""
WITH p AS (SELECT stock_id, date, stock_return FROM ({CLEAN_SECURITY_RETURNS_SQL})),
g AS (SELECT d.date, s.stock_id FROM (SELECT DISTINCT date FROM p) d, (SELECT DISTINCT stock_id FROM p) s)
SELECT date, list(stock_return ORDER BY stock_id) AS values FROM g LEFT JOIN p USING (date, stock_id) GROUP BY date
"""

SECURITY_FEED_SUMMARY_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT stock_id) AS stocks, min(date) AS first_date, max(date) AS last_date
FROM ({SECURITY_LINES_SQL})
WHERE stock_id IS NOT NULL AND date IS NOT NULL AND stock_return IS NOT NULL AND stock_return > -1
"""

_CHARACTERISTICS = ("size", "book_to_market", "profitability", "leverage", "momentum", "reversal", "volatility")
_CENTRED_RANKS = ", ".join(
    f"""CASE WHEN {c} IS NULL OR count({c}) OVER (PARTITION BY m) = 1 THEN 0 ELSE
  (rank() OVER (PARTITION BY m ORDER BY {c} NULLS LAST) - 1 + (count(*) OVER (PARTITION BY m, {c}) - 1) / 2)
  / (count({c}) OVER (PARTITION BY m) - 1) - 0.5 END AS {c}"""
    for c in _CHARACTERISTICS
)

RANKED_FEATURE_PANEL_SQL = f"""
WITH p AS (SELECT c.stock_id, c.date, date_trunc('month', c.date) AS m, c.stock_return AS v, v.vol_12m,
             CASE WHEN k.market_cap > 0 THEN k.market_cap END AS size, f.ceq, f.ib, f.lt, CASE WHEN f.at > 0 THEN f.at END AS assets
           FROM ({CLEAN_SECURITY_RETURNS_SQL}) c JOIN ({STOCK_ROLLING_FEATURES_SQL}) v USING (stock_id, date)
           JOIN ({SECURITY_MARKET_CAP_SQL}) k USING (stock_id, date) JOIN ({RETURNS_WITH_FUNDAMENTALS_SQL}) f USING (stock_id, date)
           QUALIFY row_number() OVER (PARTITION BY c.stock_id, date_trunc('month', c.date) ORDER BY c.date DESC) = 1),
g AS (SELECT a.stock_id, a.m, product(1 + b.v) - 1 AS signal
      FROM p a JOIN p b ON b.stock_id = a.stock_id AND b.m >= a.m - INTERVAL 11 MONTH AND b.m < a.m AND isfinite(b.v)
      GROUP BY a.stock_id, a.m HAVING count(*) = 11),
r AS (SELECT stock_id, date, m, size AS size, ceq / size AS book_to_market, ib / assets AS profitability,
        lt / assets AS leverage, signal AS momentum, v AS reversal, vol_12m AS volatility
      FROM p LEFT JOIN g USING (stock_id, m)),
x AS (SELECT stock_id, date, m, {", ".join(f"CASE WHEN isfinite({c}) THEN round({c}, 10) END AS {c}" for c in _CHARACTERISTICS)} FROM r)
SELECT stock_id, date, {_CENTRED_RANKS}, {" + ".join(f"({c} IS NULL)::BIGINT" for c in _CHARACTERISTICS)} AS n_missing FROM x
"""

STOCK_RETURN_PEERS_SQL = f"""
WITH r AS (SELECT stock_id, year(date) * 12 + month(date) AS m, excess_return AS v FROM ({MARKET_ADJUSTED_RETURNS_SQL})
           QUALIFY row_number() OVER (PARTITION BY stock_id, year(date) * 12 + month(date) ORDER BY date DESC) = 1),
f AS (SELECT * FROM r WHERE isfinite(v)),
c AS (SELECT a.stock_id, b.stock_id AS peer_id, count(*)::BIGINT AS n_months, corr(a.v, b.v) AS correlation
      FROM f a JOIN f b ON a.m = b.m AND a.stock_id <> b.stock_id GROUP BY ALL
      HAVING count(*) >= 24 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v))
SELECT stock_id, row_number() OVER (PARTITION BY stock_id ORDER BY round(correlation, 10) DESC, peer_id)::BIGINT AS peer_rank,
  peer_id, n_months, correlation FROM c QUALIFY peer_rank <= 10
"""


# Query name -> SQL, for the jobs restated above.
SQL_BY_QUERY = {
    "security_months_typed": SECURITY_MONTHS_TYPED_SQL,
    "clean_security_returns": CLEAN_SECURITY_RETURNS_SQL,
    "security_history_counts": SECURITY_HISTORY_COUNTS_SQL,
    "security_duplicate_keys": SECURITY_DUPLICATE_KEYS_SQL,
    "security_rejects": SECURITY_REJECTS_SQL,
    "security_panel_summary": SECURITY_PANEL_SUMMARY_SQL,
    "stock_cross_section_stats": STOCK_CROSS_SECTION_STATS_SQL,
    "stock_regime_features": STOCK_REGIME_FEATURES_SQL,
    "factor_returns_clean": FACTOR_RETURNS_CLEAN_SQL,
    "factor_calendar": FACTOR_CALENDAR_SQL,
    "factor_cross_section_stats": FACTOR_CROSS_SECTION_STATS_SQL,
    "factor_regime_features": FACTOR_REGIME_FEATURES_SQL,
    "regime_panel_summary": REGIME_PANEL_SUMMARY_SQL,
    "fundamentals_typed": FUNDAMENTALS_TYPED_SQL,
    "fundamentals_missing_profile": FUNDAMENTALS_MISSING_PROFILE_SQL,
    "clean_fundamentals": CLEAN_FUNDAMENTALS_SQL,
    "fundamentals_duplicate_keys": FUNDAMENTALS_DUPLICATE_KEYS_SQL,
    "fundamentals_panel_summary": FUNDAMENTALS_PANEL_SUMMARY_SQL,
    "latest_security_snapshot": LATEST_SECURITY_SNAPSHOT_SQL,
    "security_market_cap": SECURITY_MARKET_CAP_SQL,
    "market_adjusted_returns": MARKET_ADJUSTED_RETURNS_SQL,
    "screened_security_panel": SCREENED_SECURITY_PANEL_SQL,
    "stock_history_gaps": STOCK_HISTORY_GAPS_SQL,
    "next_month_return": NEXT_MONTH_RETURN_SQL,
    "monthly_coverage_report": MONTHLY_COVERAGE_REPORT_SQL,
    "factor_rolling_stats": FACTOR_ROLLING_STATS_SQL,
    "factor_calendar_grid": FACTOR_CALENDAR_GRID_SQL,
    "factor_rejects": FACTOR_REJECTS_SQL,
    "factor_return_revisions": FACTOR_RETURN_REVISIONS_SQL,
    "factor_name_variants": FACTOR_NAME_VARIANTS_SQL,
    "factor_series_coverage": FACTOR_SERIES_COVERAGE_SQL,
    "latest_fundamentals": LATEST_FUNDAMENTALS_SQL,
    "fundamentals_rejects": FUNDAMENTALS_REJECTS_SQL,
    "fundamentals_missing_by_year": FUNDAMENTALS_MISSING_BY_YEAR_SQL,
    "returns_with_regime": RETURNS_WITH_REGIME_SQL,
    "returns_with_fundamentals": RETURNS_WITH_FUNDAMENTALS_SQL,
    "security_firm_links": SECURITY_FIRM_LINKS_SQL,
    "date_format_profile": DATE_FORMAT_PROFILE_SQL,
    "regime_by_series": REGIME_BY_SERIES_SQL,
    "stock_rolling_features": STOCK_ROLLING_FEATURES_SQL,
    "security_return_changes": SECURITY_RETURN_CHANGES_SQL,
    "delivery_validation_counts": DELIVERY_VALIDATION_COUNTS_SQL,
    "incremental_security_returns": INCREMENTAL_SECURITY_RETURNS_SQL,
    "incremental_fundamentals": INCREMENTAL_FUNDAMENTALS_SQL,
    "incremental_factor_regime": INCREMENTAL_FACTOR_REGIME_SQL,
    "factor_mean_return_3m": FACTOR_MEAN_RETURN_3M_SQL,
    "factor_mean_return_12m": FACTOR_MEAN_RETURN_12M_SQL,
    "factor_volatility_12m": FACTOR_VOLATILITY_12M_SQL,
    "factor_sharpe_12m": FACTOR_SHARPE_12M_SQL,
    "return_dispersion": RETURN_DISPERSION_SQL,
    "return_dispersion_12m": RETURN_DISPERSION_12M_SQL,
    "number_positive_factors_3m": NUMBER_POSITIVE_FACTORS_3M_SQL,
    "number_positive_factors_12m": NUMBER_POSITIVE_FACTORS_12M_SQL,
    "factor_regime_features_lagged": FACTOR_REGIME_FEATURES_LAGGED_SQL,
    "stock_rolling_regime_join": STOCK_ROLLING_REGIME_JOIN_SQL,
    "point_in_time_dataset": POINT_IN_TIME_DATASET_SQL,
    "signal_rank_correlations": SIGNAL_RANK_CORRELATIONS_SQL,
    "stock_factor_exposures": STOCK_FACTOR_EXPOSURES_SQL,
    "size_value_factor_returns": SIZE_VALUE_FACTOR_RETURNS_SQL,
    "stock_long_term_risk": STOCK_LONG_TERM_RISK_SQL,
    "stock_return_arrays": STOCK_RETURN_ARRAYS_SQL,
    "security_feed_summary": SECURITY_FEED_SUMMARY_SQL,
    "ranked_feature_panel": RANKED_FEATURE_PANEL_SQL,
    "stock_return_peers": STOCK_RETURN_PEERS_SQL,
    "long_short_momentum_backtest": LONG_SHORT_MOMENTUM_BACKTEST_SQL,
}
