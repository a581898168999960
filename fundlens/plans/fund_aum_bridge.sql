WITH trades AS (
    SELECT fund_id, try_strptime(fund_price_on, '%Y-%m-%d')::DATE AS day, coalesce(fund_units, 0)::DECIMAL(28, 10) AS units,
           type IN ('BuyInvestment', 'SwitchBuyInvestment') AS bought
    FROM (SELECT DISTINCT * FROM investments)
    WHERE state = 'completed' AND try_strptime(fund_price_on, '%Y-%m-%d') < DATE '2024-01-01'
), prices AS (
    SELECT fund_id, strptime(amount_on, '%d/%m/%Y')::DATE AS day, arg_max(unit_value_pounds, id) AS price
    FROM fund_prices
    WHERE regexp_full_match(amount_on, '\d{2}/\d{2}/\d{4}') AND try_strptime(amount_on, '%d/%m/%Y') IS NOT NULL
      AND unit_value_pounds IS NOT NULL
    GROUP BY ALL
), valued AS (
    SELECT t.*, coalesce(p.price, 0) AS price FROM trades t ASOF LEFT JOIN prices p ON t.fund_id = p.fund_id AND t.day >= p.day
), months AS (
    SELECT fund_id, unnest(generate_series(DATE '2020-12-01', DATE '2023-12-01', INTERVAL 1 MONTH))::DATE AS flow_month
    FROM (SELECT DISTINCT fund_id FROM trades)
), held AS (
    SELECT m.fund_id, m.flow_month, last_day(m.flow_month) AS month_end,
           coalesce(sum(CASE WHEN t.bought THEN t.units ELSE -t.units END), 0)::DOUBLE AS units
    FROM months m LEFT JOIN trades t ON t.fund_id = m.fund_id AND t.day <= last_day(m.flow_month)
    GROUP BY ALL
), closing AS (
    SELECT h.fund_id, h.flow_month, h.units * coalesce(p.price, 0) AS closing
    FROM held h ASOF LEFT JOIN prices p ON h.fund_id = p.fund_id AND h.month_end >= p.day
), flows AS (
    SELECT fund_id, date_trunc('month', day)::DATE AS flow_month,
           coalesce(sum(units * price) FILTER (bought), 0) AS inflow, coalesce(sum(units * price) FILTER (NOT bought), 0) AS outflow
    FROM valued GROUP BY ALL
), joined AS (
    SELECT fund_id, flow_month, lag(closing) OVER (PARTITION BY fund_id ORDER BY flow_month) AS opening,
           coalesce(inflow, 0) AS inflow, coalesce(outflow, 0) AS outflow, closing
    FROM closing LEFT JOIN flows USING (fund_id, flow_month)
)
SELECT fund_id, flow_month, round(opening, 2) AS opening_aum, round(inflow, 2) AS inflow_value, round(outflow, 2) AS outflow_value,
       round(closing - opening - inflow + outflow, 2) AS market_change, round(closing, 2) AS closing_aum
FROM joined WHERE flow_month >= DATE '2021-01-01'
