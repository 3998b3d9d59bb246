"""Reference SQL (DuckDB dialect) stating what the core queries return.

Each constant is a self-contained query over the tables registered as views
under their own names (``quotes``, ``positions``, ``recipients``), with the
default range 2025-03-03 to 2025-05-30. They serve as independent tests of
the DataFrame implementations: the tests run both and compare the rows.
"""

# De-duplicated weekday quotes of the range, NaN as NULL, with their Monday.
_CLEAN = """
clean AS (
  SELECT symbol, ts, seq, CAST(date_trunc('week', ts) AS DATE) AS week_start,
         max(CASE WHEN isnan(open) THEN NULL ELSE open END) AS open,
         max(CASE WHEN isnan(high) THEN NULL ELSE high END) AS high,
         max(CASE WHEN isnan(low) THEN NULL ELSE low END) AS low,
         max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close,
         max(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END) AS adj_close,
         max(CASE WHEN isnan(volume) THEN NULL ELSE volume END) AS volume,
         max(CASE WHEN isnan(dividend) THEN NULL ELSE dividend END) AS dividend
  FROM quotes
  WHERE ts >= TIMESTAMP '2025-03-03 00:00:00' AND ts < TIMESTAMP '2025-05-31 00:00:00'
    AND isodow(ts) <= 5
  GROUP BY symbol, ts, seq
)"""

_BARS = _CLEAN + """,
bars AS (
  SELECT symbol, week_start,
         arg_min_null(open, struct_pack(t := ts, s := seq)) AS open,
         max(high) AS high, min(low) AS low,
         arg_max_null(close, struct_pack(t := ts, s := seq)) AS close,
         arg_max_null(adj_close, struct_pack(t := ts, s := seq)) AS adj_close,
         sum(volume) AS volume, sum(dividend) AS dividend
  FROM clean GROUP BY symbol, week_start
)"""

_PRICED = _BARS + """,
complete AS (
  SELECT * FROM bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND adj_close IS NOT NULL AND volume IS NOT NULL AND open <> 0 AND close <> 0
    AND (dividend IS NOT NULL OR starts_with(symbol, '^'))
),
priced AS (
  SELECT symbol,
         CASE WHEN ends_with(symbol, '.SA') THEN left(symbol, length(symbol) - 3) ELSE symbol END AS ticker,
         week_start, (close - open) / open * 100 AS return_pct, adj_close AS close,
         CASE WHEN starts_with(symbol, '^') THEN NULL ELSE dividend END AS dividend
  FROM complete
)"""

_HOLDINGS = _PRICED + """,
holdings AS (
  SELECT p.portfolio_id, p.asset_type, p.ticker, p.quantity, p.institution, p.account, p.product,
         b.week_start, b.return_pct, b.close, b.dividend
  FROM positions p JOIN priced b ON p.ticker || '.SA' = b.symbol
),
pret AS (
  SELECT portfolio_id, week_start,
         sum(quantity * close * return_pct) / nullif(sum(quantity * close), 0) AS return_pct
  FROM holdings GROUP BY portfolio_id, week_start
),
idx AS (
  SELECT symbol AS label, week_start, (close - open) / open * 100 AS return_pct
  FROM bars
  WHERE symbol IN ('^BVSP', '^DJI') AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL AND open <> 0 AND close <> 0
)"""

WEEKLY_BARS_SQL = "WITH " + _BARS + " SELECT * FROM bars"

COMPLETE_BARS_SQL = "WITH " + _PRICED + " SELECT * FROM complete"

SYMBOL_RETURNS_SQL = "WITH " + _PRICED + " SELECT ticker, week_start, return_pct, close, dividend FROM priced"

HOLDING_RETURNS_SQL = "WITH " + _HOLDINGS + " SELECT * FROM holdings"

PORTFOLIO_RETURN_SQL = "WITH " + _HOLDINGS + " SELECT * FROM pret"

PORTFOLIO_VALUE_SQL = (
    "WITH " + _HOLDINGS + " SELECT portfolio_id, week_start, sum(quantity * close) AS market_value "
    "FROM holdings GROUP BY portfolio_id, week_start"
)

INDEX_RETURNS_SQL = "WITH " + _HOLDINGS + " SELECT * FROM idx"

COMPLETE_WEEKS_SQL = "WITH " + _HOLDINGS + """,
need AS (
  SELECT portfolio_id, count(DISTINCT ticker) AS n FROM positions WHERE ticker IS NOT NULL GROUP BY portfolio_id
),
have AS (
  SELECT portfolio_id, week_start, count(DISTINCT ticker) AS n FROM holdings GROUP BY portfolio_id, week_start
)
SELECT h.portfolio_id, h.week_start FROM have h JOIN need n USING (portfolio_id) WHERE h.n = n.n AND n.n > 0"""

BENCHMARK_REPORT_SQL = "WITH " + _HOLDINGS + """,
rows_ AS (
  SELECT portfolio_id, week_start, 'CARTEIRA' AS label, return_pct FROM pret
  UNION ALL
  SELECT p.portfolio_id, p.week_start, i.label, i.return_pct FROM pret p JOIN idx i USING (week_start)
)
SELECT portfolio_id, week_start, label, return_pct,
       CAST(row_number() OVER (PARTITION BY portfolio_id, week_start
                               ORDER BY return_pct DESC NULLS LAST, label ASC) AS INTEGER) AS rank
FROM rows_"""

DIVIDEND_REPORT_SQL = "WITH " + _HOLDINGS + """,
d AS (
  SELECT DISTINCT portfolio_id, week_start, ticker, asset_type, dividend, close, return_pct
  FROM holdings WHERE dividend > 0
)
SELECT portfolio_id, week_start,
       CAST(row_number() OVER (PARTITION BY portfolio_id, week_start
            ORDER BY return_pct DESC, ticker ASC, asset_type ASC) AS INTEGER) AS rank,
       ticker, asset_type, dividend, dividend / close * 100 AS dividend_yield_pct
FROM d"""

MOVERS_REPORT_SQL = "WITH " + _HOLDINGS + """,
d AS (SELECT DISTINCT portfolio_id, week_start, ticker, asset_type, return_pct FROM holdings),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY portfolio_id, week_start ORDER BY return_pct DESC, ticker, asset_type) AS t,
    row_number() OVER (PARTITION BY portfolio_id, week_start ORDER BY return_pct ASC, ticker DESC, asset_type DESC) AS b
  FROM d
)
SELECT portfolio_id, week_start, 'top' AS side, CAST(t AS INTEGER) AS rank, ticker, asset_type, return_pct FROM r WHERE t <= 3
UNION ALL
SELECT portfolio_id, week_start, 'bottom', CAST(b AS INTEGER), ticker, asset_type, return_pct FROM r WHERE b <= 3"""

HOLDINGS_REPORT_SQL = "WITH " + _HOLDINGS + """,
d AS (SELECT DISTINCT portfolio_id, week_start, ticker, asset_type, close, return_pct FROM holdings)
SELECT portfolio_id, week_start,
       CAST(row_number() OVER (PARTITION BY portfolio_id, week_start
            ORDER BY return_pct DESC, ticker, asset_type) AS INTEGER) AS rank,
       ticker, asset_type, close, return_pct
FROM d"""

RECIPIENT_ADDRESSES_SQL = """
SELECT DISTINCT portfolio_id, lower(trim(recipient)) AS recipient
FROM recipients WHERE recipient IS NOT NULL AND trim(recipient) <> ''"""

QUOTE_REVISIONS_SQL = """
WITH c AS (
  SELECT symbol, ts, seq, max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close
  FROM quotes WHERE ts IS NOT NULL GROUP BY symbol, ts, seq
)
SELECT symbol, ts, count(*) AS versions, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min_null(close, seq) AS first_close, arg_max_null(close, seq) AS last_close
FROM c GROUP BY symbol, ts HAVING count(*) >= 2"""

TICKER_HOLDERS_SQL = "WITH " + _HOLDINGS + """
SELECT week_start, ticker, count(DISTINCT portfolio_id) AS holders, count(*) AS lots,
       sum(quantity) AS quantity, sum(quantity * close) AS market_value, max(close) AS close
FROM holdings GROUP BY week_start, ticker"""

DIVIDEND_INCOME_SQL = "WITH " + _HOLDINGS + """
SELECT portfolio_id, week_start, count(*) AS paying_lots, sum(quantity * dividend) AS income
FROM holdings WHERE dividend > 0 GROUP BY portfolio_id, week_start"""

ASSET_TYPE_BREAKDOWN_SQL = "WITH " + _HOLDINGS + """,
g AS (
  SELECT portfolio_id, week_start, asset_type, sum(quantity * close) AS mv,
         sum(quantity * close * return_pct) AS vr
  FROM holdings GROUP BY portfolio_id, week_start, asset_type
)
SELECT portfolio_id, week_start, asset_type, mv AS market_value,
       mv / nullif(sum(mv) OVER (PARTITION BY portfolio_id, week_start), 0) AS weight,
       vr / nullif(mv, 0) AS return_pct
FROM g"""

_WEEKS = """
weeks AS (
  SELECT CAST(w AS DATE) AS week_start
  FROM range(TIMESTAMP '2025-03-03', TIMESTAMP '2025-05-27', INTERVAL 7 DAY) t(w)
)"""

_AON = _HOLDINGS + """,
need AS (
  SELECT portfolio_id, count(DISTINCT ticker) AS n FROM positions WHERE ticker IS NOT NULL GROUP BY portfolio_id
),
cw AS (
  SELECT h.portfolio_id, h.week_start
  FROM (SELECT portfolio_id, week_start, count(DISTINCT ticker) AS n FROM holdings GROUP BY ALL) h
  JOIN need USING (portfolio_id) WHERE h.n = need.n AND need.n > 0
),
aon AS (SELECT h.* FROM holdings h SEMI JOIN cw USING (portfolio_id, week_start))"""

CLEAN_QUOTES_SQL = """
SELECT symbol, ts, seq,
       max(CASE WHEN isnan(open) THEN NULL ELSE open END) AS open,
       max(CASE WHEN isnan(high) THEN NULL ELSE high END) AS high,
       max(CASE WHEN isnan(low) THEN NULL ELSE low END) AS low,
       max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close,
       max(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END) AS adj_close,
       max(CASE WHEN isnan(volume) THEN NULL ELSE volume END) AS volume,
       max(CASE WHEN isnan(dividend) THEN NULL ELSE dividend END) AS dividend,
       min(received_at) AS received_at
FROM quotes WHERE ts IS NOT NULL GROUP BY symbol, ts, seq"""

QUOTE_QUARANTINE_SQL = "SELECT * FROM quotes WHERE ts IS NULL"

SCAN_QUOTES_SQL = """
SELECT * FROM quotes
WHERE ts >= TIMESTAMP '2025-03-03' AND ts < TIMESTAMP '2025-05-31'
  AND symbol IN (SELECT ticker || '.SA' FROM positions WHERE ticker IS NOT NULL)"""

SCAN_BENCHMARKS_SQL = """
SELECT * EXCLUDE (dividend) FROM quotes
WHERE ts >= TIMESTAMP '2025-03-03' AND ts < TIMESTAMP '2025-05-31' AND symbol IN ('^BVSP', '^DJI')"""

HELD_SYMBOLS_SQL = "SELECT DISTINCT ticker || '.SA' AS symbol FROM positions WHERE ticker IS NOT NULL"

TICKER_OF_SYMBOL_SQL = """
SELECT DISTINCT symbol,
       CASE WHEN ends_with(symbol, '.SA') THEN left(symbol, length(symbol) - 3) ELSE symbol END AS ticker
FROM quotes"""

INCOMPLETE_BARS_SQL = "WITH " + _BARS + """
SELECT symbol, week_start, list_filter([
         CASE WHEN open IS NULL THEN 'open' END, CASE WHEN high IS NULL THEN 'high' END,
         CASE WHEN low IS NULL THEN 'low' END, CASE WHEN close IS NULL THEN 'close' END,
         CASE WHEN adj_close IS NULL THEN 'adj_close' END, CASE WHEN volume IS NULL THEN 'volume' END,
         CASE WHEN dividend IS NULL AND NOT starts_with(symbol, '^') THEN 'dividend' END,
         CASE WHEN open = 0 THEN 'zero_open' END, CASE WHEN close = 0 THEN 'zero_close' END], lambda x: x IS NOT NULL) AS problems
FROM bars
WHERE NOT (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND adj_close IS NOT NULL AND volume IS NOT NULL AND open <> 0 AND close <> 0
    AND (dividend IS NOT NULL OR starts_with(symbol, '^')))"""

RANK_SYMBOLS_SQL = "WITH " + _PRICED + """
SELECT ticker, week_start, return_pct,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY return_pct DESC, ticker) AS INTEGER) AS rank
FROM priced"""

TOP_MOVERS_UNIVERSE_SQL = "WITH " + _PRICED + """,
r AS (
  SELECT ticker, week_start, return_pct,
         row_number() OVER (PARTITION BY week_start ORDER BY return_pct DESC, ticker) AS t,
         row_number() OVER (PARTITION BY week_start ORDER BY return_pct ASC, ticker DESC) AS b
  FROM priced WHERE ends_with(symbol, '.SA')
)
SELECT week_start, 'top' AS side, CAST(t AS INTEGER) AS rank, ticker, return_pct FROM r WHERE t <= 3
UNION ALL
SELECT week_start, 'bottom', CAST(b AS INTEGER), ticker, return_pct FROM r WHERE b <= 3"""

DIVIDEND_CALENDAR_SQL = "WITH " + _PRICED + """
SELECT ticker, week_start, dividend, close, dividend / close * 100 AS dividend_yield_pct
FROM priced WHERE ends_with(symbol, '.SA') AND dividend > 0"""

DIVIDEND_PAYERS_SQL = "WITH " + _HOLDINGS + " SELECT * FROM holdings WHERE dividend > 0"

POSITION_CONTRIBUTIONS_SQL = "WITH " + _HOLDINGS + """,
v AS (SELECT *, quantity * close AS market_value FROM holdings),
t AS (SELECT *, sum(market_value) OVER (PARTITION BY portfolio_id, week_start) AS total FROM v)
SELECT portfolio_id, week_start, asset_type, ticker, quantity, market_value,
       market_value / nullif(total, 0) AS weight, return_pct * market_value / nullif(total, 0) AS contribution_pct
FROM t"""

HOLDING_RETURNS_ALL_OR_NOTHING_SQL = "WITH " + _AON + " SELECT * FROM aon"

PORTFOLIO_RETURN_ALL_OR_NOTHING_SQL = "WITH " + _AON + """
SELECT portfolio_id, week_start,
       sum(quantity * close * return_pct) / nullif(sum(quantity * close), 0) AS return_pct
FROM aon GROUP BY portfolio_id, week_start"""

MOVERS_REPORT_BY_VALUES_SQL = "WITH " + _HOLDINGS + """,
d AS (SELECT portfolio_id, week_start, asset_type, return_pct, min(ticker) AS ticker FROM holdings GROUP BY ALL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY portfolio_id, week_start ORDER BY return_pct DESC, ticker, asset_type) AS t,
    row_number() OVER (PARTITION BY portfolio_id, week_start ORDER BY return_pct ASC, ticker DESC, asset_type DESC) AS b
  FROM d
)
SELECT portfolio_id, week_start, 'top' AS side, CAST(t AS INTEGER) AS rank, ticker, asset_type, return_pct FROM r WHERE t <= 3
UNION ALL
SELECT portfolio_id, week_start, 'bottom', CAST(b AS INTEGER), ticker, asset_type, return_pct FROM r WHERE b <= 3"""

HOLDINGS_REPORT_BY_VALUES_SQL = "WITH " + _HOLDINGS + """,
d AS (SELECT portfolio_id, week_start, asset_type, close, return_pct, min(ticker) AS ticker FROM holdings GROUP BY ALL)
SELECT portfolio_id, week_start,
       CAST(row_number() OVER (PARTITION BY portfolio_id, week_start ORDER BY return_pct DESC, ticker, asset_type) AS INTEGER) AS rank,
       ticker, asset_type, close, return_pct
FROM d"""

UNPRICED_LOTS_SQL = "WITH " + _PRICED + ", " + _WEEKS + """
SELECT p.portfolio_id, w.week_start, p.asset_type, p.ticker, p.quantity,
       CASE WHEN b.symbol IS NULL THEN 'no_quotes' ELSE 'incomplete_bar' END AS reason
FROM positions p CROSS JOIN weeks w
LEFT JOIN bars b ON b.symbol = p.ticker || '.SA' AND b.week_start = w.week_start
LEFT JOIN complete c ON c.symbol = p.ticker || '.SA' AND c.week_start = w.week_start
WHERE p.ticker IS NOT NULL AND c.symbol IS NULL"""

PORTFOLIO_COVERAGE_SQL = "WITH " + _AON + ", " + _WEEKS + """,
lots AS (
  SELECT portfolio_id, count(*) AS lots, count(*) FILTER (WHERE ticker IS NULL) AS null_ticker_lots
  FROM positions GROUP BY portfolio_id
),
priced_lots AS (SELECT portfolio_id, week_start, count(*) AS n FROM holdings GROUP BY ALL)
SELECT l.portfolio_id, w.week_start, l.lots, l.null_ticker_lots, coalesce(p.n, 0) AS priced_lots,
       l.lots - l.null_ticker_lots - coalesce(p.n, 0) AS unpriced_lots,
       (c.portfolio_id IS NOT NULL) AS all_priced
FROM lots l CROSS JOIN weeks w
LEFT JOIN priced_lots p ON p.portfolio_id = l.portfolio_id AND p.week_start = w.week_start
LEFT JOIN cw c ON c.portfolio_id = l.portfolio_id AND c.week_start = w.week_start"""

POSITION_CHECKS_SQL = """
WITH g AS (
  SELECT portfolio_id, asset_type, ticker, quantity, institution, account, product, count(*) AS n
  FROM positions GROUP BY ALL
),
s AS (SELECT DISTINCT symbol FROM quotes)
SELECT portfolio_id, CAST(sum(n) AS BIGINT) AS lots, CAST(sum(n - 1) AS BIGINT) AS duplicate_lots,
       CAST(coalesce(sum(n) FILTER (WHERE ticker IS NULL), 0) AS BIGINT) AS null_ticker,
       CAST(coalesce(sum(n) FILTER (WHERE ticker IS NOT NULL AND ticker || '.SA' NOT IN (SELECT symbol FROM s)), 0) AS BIGINT) AS unquoted_ticker,
       CAST(coalesce(sum(n) FILTER (WHERE ticker IS NOT NULL AND (ticker <> upper(trim(ticker)) OR ends_with(ticker, '.SA'))), 0) AS BIGINT) AS untidy_ticker,
       CAST(coalesce(sum(n) FILTER (WHERE quantity IS NULL), 0) AS BIGINT) AS null_quantity,
       CAST(coalesce(sum(n) FILTER (WHERE quantity = 0), 0) AS BIGINT) AS zero_quantity,
       CAST(coalesce(sum(n) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS negative_quantity
FROM g GROUP BY portfolio_id"""

UNDELIVERABLE_REPORTS_SQL = "WITH " + _HOLDINGS + """,
usable AS (
  SELECT portfolio_id, count(*) FILTER (WHERE recipient IS NOT NULL AND trim(recipient) <> '') AS n
  FROM recipients GROUP BY portfolio_id
),
keys AS (SELECT DISTINCT portfolio_id, week_start FROM holdings)
SELECT k.portfolio_id, k.week_start,
       CASE WHEN u.portfolio_id IS NULL THEN 'no_recipient' ELSE 'blank_recipient' END AS reason
FROM keys k LEFT JOIN usable u USING (portfolio_id)
WHERE u.portfolio_id IS NULL OR u.n = 0"""

BENCHMARK_BEATERS_SQL = "WITH " + _HOLDINGS + """,
iw AS (
  SELECT week_start, max(return_pct) FILTER (WHERE label = '^BVSP') AS b1,
         max(return_pct) FILTER (WHERE label = '^DJI') AS b2
  FROM idx GROUP BY week_start
)
SELECT p.week_start, count(p.return_pct) AS portfolios,
       CASE WHEN max(b1) IS NULL THEN NULL ELSE count(*) FILTER (WHERE p.return_pct > b1) END AS beat_bvsp,
       CASE WHEN max(b2) IS NULL THEN NULL ELSE count(*) FILTER (WHERE p.return_pct > b2) END AS beat_dji,
       CASE WHEN max(b1) IS NULL OR max(b2) IS NULL THEN NULL
            ELSE count(*) FILTER (WHERE p.return_pct > b1 AND p.return_pct > b2) END AS beat_both
FROM pret p LEFT JOIN iw USING (week_start) GROUP BY p.week_start"""


# Query name -> reference SQL.
# Held tickers that aren't quoted, with the quoted ones fewest steps away.
TICKER_SUGGESTIONS_SQL = """
WITH quoted AS (SELECT DISTINCT left(symbol, length(symbol) - 3) AS suggestion FROM quotes WHERE ends_with(symbol, '.SA')),
held AS (
  SELECT ticker, count(*) AS lots, regexp_replace(upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), '\\.SA$', '') AS tidy
  FROM positions WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT suggestion FROM quoted) GROUP BY ticker
),
pairs AS (SELECT ticker, suggestion, damerau_levenshtein(tidy, suggestion) AS distance, lots FROM held, quoted)
SELECT ticker, suggestion, CAST(distance AS INT) AS distance, lots FROM pairs
WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY ticker)
"""

# The last adjusted close of each symbol at or before 18:00 of each weekday, and what portfolios are worth by it.
PORTFOLIO_VALUE_AT_SQL = """
WITH times AS (
  SELECT "at" FROM (SELECT unnest(generate_series(TIMESTAMP '2025-03-03 18:00:00', TIMESTAMP '2025-05-30 18:00:00', INTERVAL 1 DAY)) AS "at")
  WHERE isodow("at") <= 5
),
clean AS (
  SELECT symbol, ts, seq, max(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END) AS price
  FROM quotes WHERE ts IS NOT NULL GROUP BY symbol, ts, seq
),
prices AS (
  SELECT "at", symbol, arg_max(price, struct_pack(t := ts, s := seq)) AS price, max(ts) AS ts
  FROM times JOIN clean ON ts <= "at" WHERE price IS NOT NULL GROUP BY "at", symbol
),
valued AS (
  SELECT portfolio_id, "at", count(*) AS priced_lots, sum(quantity * price) AS market_value, min(ts) AS oldest_quote
  FROM positions JOIN prices ON ticker || '.SA' = symbol GROUP BY portfolio_id, "at"
)
SELECT portfolio_id, "at", coalesce(priced_lots, 0) AS priced_lots, market_value, oldest_quote
FROM (SELECT DISTINCT portfolio_id FROM positions) CROSS JOIN times LEFT JOIN valued USING (portfolio_id, "at")
"""

# Quotes that close over 15% away from the median of their symbol's closes of the 96 hours before.
PRICE_OUTLIERS_SQL = """
WITH clean AS (
  SELECT symbol, ts, seq, max(close) AS close
  FROM quotes WHERE ts IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) GROUP BY symbol, ts, seq
),
judged AS (
  SELECT *, median(close) OVER recent AS median, count(*) OVER recent AS n FROM clean
  WINDOW recent AS (PARTITION BY symbol ORDER BY ts RANGE BETWEEN INTERVAL 96 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT symbol, ts, seq, close, median, (close - median) / median * 100 AS deviation_pct
FROM judged WHERE n >= 5 AND median > 0 AND abs(close - median) / median * 100 > 15
"""

# Every trading hour of every symbol from its first quoted one, with unbroken runs of silent ones counted.
QUOTE_OUTAGES_SQL = """
WITH quoted AS (
  SELECT DISTINCT symbol, date_trunc('hour', ts) AS hour FROM quotes
  WHERE ts >= TIMESTAMP '2025-03-03 00:00:00' AND ts < TIMESTAMP '2025-05-31 00:00:00'
    AND isodow(ts) <= 5 AND hour(ts) BETWEEN 10 AND 17
),
hours AS (
  SELECT day + to_hours(h) AS hour, row_number() OVER (ORDER BY day, h) AS place
  FROM (SELECT DISTINCT date_trunc('day', hour)::TIMESTAMP AS day FROM quoted) CROSS JOIN (SELECT unnest(range(10, 18)) AS h)
),
grid AS (
  SELECT s.symbol, h.hour, h.place, q.hour IS NULL AS silent,
         count(q.hour) OVER (PARTITION BY s.symbol ORDER BY h.place) AS run
  FROM (SELECT symbol, min(hour) AS since FROM quoted GROUP BY symbol) s
  JOIN hours h ON h.hour >= s.since LEFT JOIN quoted q ON q.symbol = s.symbol AND q.hour = h.hour
),
runs AS (
  SELECT symbol, min(hour) AS silent_from, max(place) AS last_place, count(*) AS hours FROM grid WHERE silent GROUP BY symbol, run
)
SELECT symbol, silent_from, h.hour AS silent_until, hours FROM runs LEFT JOIN hours h ON h.place = last_place + 1
"""

# All pairs of tickers, the five best of each.
SIMILAR_SYMBOLS_SQL = "WITH " + _PRICED + """,
pairs AS (
  SELECT a.ticker, b.ticker AS similar_ticker, corr(a.return_pct, b.return_pct) AS correlation, count(*) AS weeks
  FROM priced a JOIN priced b ON a.week_start = b.week_start AND a.ticker <> b.ticker
  GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 10 AND min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct)
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, similar_ticker) <= 5
"""

REFERENCE_SQL = {
}
