"""Common table expressions shared by the queries' SQL definitions.

Three of them define ``kept``, the bars deduplicated by ticker and date, from different sources.
Downstream CTEs work with any of these definitions.
"""

TICKER_DATE_WINDOW = "PARTITION BY ticker ORDER BY date"

DEDUP_WINDOW = """PARTITION BY ticker, date ORDER BY
    volume DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST, open DESC NULLS LAST"""

DEDUPED_BARS_CTE = (
    f"kept AS (SELECT * FROM bars QUALIFY row_number() OVER ({DEDUP_WINDOW}) = 1)"
)

VENDOR_HEADERS_CTE = r"""
files AS (
    SELECT *, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS texts,
           string_split(lower(regexp_replace(texts[1], '"\(''([^'']*)''[^"]*"', '\1', 'g')), ',') AS given,
           list_prepend('date', given[2:]) AS names
    FROM vendor_files WHERE content IS NOT NULL
)"""

VENDOR_LINES_CTE = rf"""{VENDOR_HEADERS_CTE},
texts AS (
    SELECT *, string_split(line, ',') AS fields,
           CASE WHEN regexp_matches(line, '^\d{{4}}-\d\d-\d\d') THEN try_cast(line[:10] AS DATE) END AS day
    FROM (SELECT file_id, ticker, fetched_at, names, unnest(texts) AS line,
                 generate_subscripts(texts, 1)::INT AS line_no FROM files)
    WHERE line_no > 1 AND line <> '' AND line NOT LIKE 'Ticker,%' AND line NOT LIKE 'Date,%'
),
judged AS (
    SELECT *, CASE WHEN len(fields) <> len(names) THEN 'bad_width'
                   WHEN day IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
           [CASE WHEN status = 'ok' AND isfinite(try_cast(field AS DOUBLE))
                 THEN try_cast(field AS DOUBLE) END FOR field IN fields] AS numbers
    FROM texts
),
lines AS (
    SELECT file_id, line_no, fetched_at, status, CASE WHEN status = 'ok' THEN day END AS date,
           numbers[list_position(names, 'open')] AS open,
           numbers[list_position(names, 'high')] AS high,
           numbers[list_position(names, 'low')] AS low,
           numbers[list_position(names, 'close')] AS close,
           try_cast(trunc(numbers[list_position(names, 'volume')]) AS BIGINT) AS volume, ticker
    FROM judged
)"""

LOOKBACK_FILTER = "date >= DATE '2025-10-01' - 730 AND date < DATE '2025-10-01'"

DEDUPED_DOWNLOADS_CTE = f"""{VENDOR_LINES_CTE},
kept AS (
    SELECT date, open, high, low, close, volume, ticker FROM lines
    WHERE ticker IN (SELECT ticker FROM universes) AND {LOOKBACK_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
)"""

DELIVERIES_CTE = """
deliveries AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
        if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close)
    FROM bar_feed WHERE ticker IS NOT NULL AND date IS NOT NULL
)"""

LATEST_VERSION_ORDER = "ORDER BY quoted_at DESC NULLS LAST, delivery_id DESC"

LATEST_VERSIONS_CTE = f"""{DELIVERIES_CTE},
latest AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY ticker, date {LATEST_VERSION_ORDER}) = 1
)"""

MERGED_BARS_CTE = f"""{LATEST_VERSIONS_CTE},
kept AS (
    SELECT date, open, high, low, close, volume, ticker, delivery_id FROM latest
    UNION ALL
    SELECT *, NULL FROM bars ANTI JOIN latest USING (ticker, date)
    QUALIFY row_number() OVER ({DEDUP_WINDOW}) = 1
)"""

RETURNS_CTE = f"""
returns AS (
    SELECT *, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) * 100 AS daily_return
    FROM kept WINDOW w AS ({TICKER_DATE_WINDOW})
)"""

INDICATORS_CTE = f"""
frames AS (
    SELECT *, avg(close) OVER (w ROWS 6 PRECEDING) AS ma7, avg(close) OVER last30 AS ma30,
           stddev_samp(daily_return) OVER last30
               * (min(daily_return) OVER last30 < max(daily_return) OVER last30)::INT AS volatility_30d,
           avg(daily_return) OVER last30 AS mean_return, max(close) OVER w AS peak,
           sum(greatest(daily_return, 0)) OVER (w ROWS 13 PRECEDING) AS gains,
           sum(greatest(-daily_return, 0)) OVER (w ROWS 13 PRECEDING) AS losses
    FROM returns WINDOW w AS ({TICKER_DATE_WINDOW}), last30 AS ({TICKER_DATE_WINDOW} ROWS 29 PRECEDING)
),
kpis AS (
    SELECT date, open, high, low, close, volume, ticker, daily_return, ma7, ma30, volatility_30d,
           (mean_return - 0.02::DOUBLE / 252) / nullif(volatility_30d, 0) AS sharpe_ratio,
           (close - peak) / nullif(peak, 0) * 100 AS max_drawdown,
           CASE WHEN losses = 0 THEN 100 ELSE 100 * gains / (gains + losses) END AS rsi
    FROM frames
)"""

KPIS_CTE = f"{RETURNS_CTE}, {INDICATORS_CTE}"

RSI_ZONES_CTE = f"""{KPIS_CTE},
labelled AS (
    SELECT *, CASE WHEN round(rsi, 9) > 70 THEN 'overbought'
                   WHEN round(rsi, 9) < 30 THEN 'oversold' ELSE 'neutral' END AS rsi_zone
    FROM kpis
),
zones AS (
    SELECT *, lag(rsi_zone) OVER w AS zone_before, row_number() OVER w AS row_no,
           lead(date) OVER w IS NULL AS is_last
    FROM labelled WINDOW w AS ({TICKER_DATE_WINDOW})
)"""

UNIVERSE_MEMBERS_CTE = "members AS (SELECT universe_id, ticker, min(position) AS place FROM universes GROUP BY ALL)"

LIST_ORDER_PAIRS_CTE = f"""{UNIVERSE_MEMBERS_CTE},
pairs AS (
    SELECT universe_id, a.ticker AS ticker1, b.ticker AS ticker2
    FROM members a JOIN members b USING (universe_id) WHERE a.place < b.place
)"""

TICKER_ORDER_PAIRS_CTE = f"""{UNIVERSE_MEMBERS_CTE},
pairs AS (
    SELECT universe_id, a.ticker AS ticker1, b.ticker AS ticker2
    FROM members a JOIN members b USING (universe_id) WHERE a.ticker < b.ticker
)"""

# Missing returns are treated as 0, so they contribute to the date count but not to the sums.
MOMENTS_CTE = """
moments AS (
    SELECT ticker, dates, sum(daily_return) AS total,
           sum(daily_return * daily_return) - total * total / dates AS spread
    FROM (SELECT *, (SELECT count(DISTINCT date) FROM kept) AS dates FROM returns)
    GROUP BY ticker, dates HAVING bool_or(daily_return <> 0)
)"""

CORRELATIONS_CTE = f"""{MOMENTS_CTE},
products AS (
    SELECT ticker1, ticker2, sum(a.daily_return * b.daily_return) AS product
    FROM (SELECT DISTINCT ticker1, ticker2 FROM pairs)
    JOIN returns a ON a.ticker = ticker1
    JOIN returns b ON b.ticker = ticker2 AND b.date = a.date
    GROUP BY ALL
),
correlations AS (
    SELECT pairs.*,
           (coalesce(product, 0) - a.total * b.total / a.dates) / sqrt(a.spread * b.spread) AS correlation
    FROM pairs LEFT JOIN products USING (ticker1, ticker2)
    LEFT JOIN moments a ON a.ticker = ticker1
    LEFT JOIN moments b ON b.ticker = ticker2
)"""

UNIVERSE_CORRELATIONS_CTE = f"{RETURNS_CTE}, {LIST_ORDER_PAIRS_CTE}, {CORRELATIONS_CTE}"
