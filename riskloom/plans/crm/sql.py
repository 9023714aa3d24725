"""DuckDB SQL equivalents of the CRM reports, run against views named after the source tables."""

from riskloom.plans.sql_terms import number, safe_divide, rounded_divide, to_utc

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.]\d{3})?"
_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]+"


def _parse_timestamp_sql(expr: str) -> str:
    with_tz = rf"""CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)') THEN {expr} END"""
    return to_utc(f"try_cast({with_tz} AS TIMESTAMPTZ)")


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


_OFFERS_CTE = f"""offer AS (
    SELECT row_no, offer_month, contact_key, product_key, {number("capital")} AS capital,
        {number("monthly_fee")} AS monthly_fee, {number("agreement_total")} AS agreement_total,
        (agreement_id IS NOT NULL)::INTEGER AS sold
    FROM crm_offers
    QUALIFY row_no = min(row_no) OVER (PARTITION BY contact_key, product_key, offer_month)
)"""

CRM_CONTACTS_MART = f"""
SELECT row_no, contact_key, instant AS contacted_at, strftime(instant, '%Y-%m') AS contact_month,
    {_trim_sql("outcome")} AS outcome, {_trim_sql("outcome_detail")} AS outcome_detail,
    {_trim_sql("explanation")} AS explanation, seller_key
FROM (SELECT *, {_parse_timestamp_sql("contacted_at")} AS instant FROM crm_contacts)
QUALIFY row_no = min(row_no) OVER (PARTITION BY contact_key, instant, seller_key)
"""

_CALLS_CTE = f"phone_call AS ({CRM_CONTACTS_MART})"

CRM_SELLERS_MART = f"""
SELECT *, floor(epoch(TIMESTAMP '2025-07-31' - created_at) / 86400)::INTEGER AS tenure_days,
    {rounded_divide("tenure_days::BIGINT", "365", 1)} AS tenure_years
FROM (SELECT seller_key, min({_parse_timestamp_sql("created_at")}) AS created_at FROM crm_sellers GROUP BY 1)
"""

CRM_MONTHLY_CONVERSION = f"""
WITH {_OFFERS_CTE}
SELECT offer_month, count(*) AS offers, sum(sold)::BIGINT AS agreements,
    {rounded_divide("100 * agreements", "offers", 2, half_even=True)} AS conversion_pct
FROM offer WHERE offer_month IS NOT NULL GROUP BY 1
"""

CRM_MASTER_MART = f"""
WITH {_OFFERS_CTE}, {_CALLS_CTE}, history AS (
    SELECT contact_key, count(*) AS n_contacts,
        last(outcome ORDER BY place) AS last_outcome,
        last(outcome_detail ORDER BY place) AS last_detail,
        last(explanation ORDER BY place) AS last_explanation,
        floor(epoch(max(contacted_at) - min(contacted_at)) / 86400)::INTEGER AS span_days,
        last(seller_key ORDER BY place) FILTER (seller_key IS NOT NULL) AS seller_key
    FROM (
        SELECT *, row_number() OVER (ORDER BY contacted_at NULLS LAST, row_no) AS place
        FROM phone_call
    )
    GROUP BY 1
)
SELECT offer.*, n_contacts, last_outcome, last_detail, last_explanation, span_days,
    tenure_years AS seller_years
FROM offer LEFT JOIN history USING (contact_key) LEFT JOIN ({CRM_SELLERS_MART}) USING (seller_key)
"""


def _audit_sql(table: str, key: str, **parse_exprs: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table}))
                AS duplicate_rows,
            count(*) - count({column}) AS null_count, count({column}) - count({expr}) AS unreadable
        FROM {table}"""
        for column, expr in parse_exprs.items()
    )


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


CRM_EXTRACT_AUDIT = " UNION ALL ".join(
    [
        _audit_sql(
            "crm_offers",
            "contact_key, product_key, offer_month",
            **_identity_mapping(
                "offer_month", "contact_key", "product_key", "agreement_id"
            ),
            **{
                name: number(name)
                for name in ("capital", "monthly_fee", "agreement_total")
            },
        ),
        _audit_sql(
            "crm_contacts",
            f"contact_key, {_parse_timestamp_sql('contacted_at')}, seller_key",
            **_identity_mapping(
                "contact_key", "outcome", "outcome_detail", "explanation", "seller_key"
            ),
            contacted_at=_parse_timestamp_sql("contacted_at"),
        ),
        _audit_sql(
            "crm_sellers",
            "seller_key",
            seller_key="seller_key",
            created_at=_parse_timestamp_sql("created_at"),
        ),
    ]
)

CRM_EFFORT_TREND = f"""
WITH {_CALLS_CTE}, months AS (
    SELECT offer_month, count(*) AS calls, agreements,
        {rounded_divide("calls", "agreements", 1, half_even=True)} AS calls_per_agreement
    FROM ({CRM_MONTHLY_CONVERSION}) JOIN phone_call ON contact_month = offer_month
    GROUP BY offer_month, agreements
)
SELECT *, avg(calls_per_agreement::DOUBLE) OVER () AS mean_effort,
    row_number() OVER (ORDER BY offer_month DESC) <= 5 AS is_recent
FROM months
"""

CRM_FUNNEL_SUMMARY = f"""
WITH {_OFFERS_CTE}, months AS ({CRM_MONTHLY_CONVERSION}), funnel AS (
    SELECT count(*) AS offers,
        count(*) FILTER (contact_key IN (SELECT contact_key FROM crm_contacts)) AS managed,
        count(*) FILTER (sold = 1) AS agreements,
        {safe_divide("100 * managed", "offers")} AS managed_pct,
        {safe_divide("100 * agreements", "managed")} AS closing_pct,
        {safe_divide("100 * agreements", "offers")} AS conversion_pct,
        avg(capital) AS mean_capital, avg(agreement_total) FILTER (sold = 1) AS mean_agreement
    FROM offer
)
SELECT *, (SELECT avg(m.conversion_pct::DOUBLE) FROM months m) AS mean_monthly_pct,
    (SELECT offer_month FROM months m ORDER BY m.agreements DESC, 1 LIMIT 1) AS best_month,
    (SELECT offer_month FROM months m ORDER BY m.agreements, 1 LIMIT 1) AS worst_month,
    (SELECT offer_month FROM months m ORDER BY m.conversion_pct DESC, 1 LIMIT 1) AS best_rate_month
FROM funnel
"""

CRM_REFUSAL_REASONS = f"""
WITH {_CALLS_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, explanation))::INTEGER AS reason_rank,
    explanation, count(*) AS refusals, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM phone_call
WHERE outcome IN ('Localizado sin acuerdo', 'Titular cuelga llamada') AND explanation IS NOT NULL
GROUP BY explanation
QUALIFY reason_rank <= 8
"""

CRM_CONVERSION_BY_OUTCOME = f"""
WITH {_OFFERS_CTE}, {_CALLS_CTE}
SELECT outcome, count(*) AS calls,
    count(*) FILTER (contact_key IN (SELECT contact_key FROM offer WHERE sold = 1))
        AS converted_calls,
    {rounded_divide("100 * converted_calls", "calls", 1, half_even=True)} AS conversion_pct
FROM phone_call SEMI JOIN offer USING (contact_key)
GROUP BY 1
"""

_MONTH_COLUMNS = ", ".join(
    f"nullif(count(*) FILTER (month(contacted_at) = {month}), 0) AS m{month:02}"
    for month in range(1, 13)
)

CRM_ACTIVITY_PIVOT = f"""
WITH {_CALLS_CTE}
SELECT year(contacted_at)::INTEGER AS call_year, {_MONTH_COLUMNS}
FROM phone_call WHERE contacted_at IS NOT NULL GROUP BY 1
"""
