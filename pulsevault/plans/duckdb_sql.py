"""DuckDB SQL (DuckDB dialect) stating what several queries return.

Each statement reads the raw tables registered as views under their own
names and computes, independently of the Spark plans, the same result as
the query of the same name. The test suite runs both and compares them.
"""

from __future__ import annotations

_TS_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}'"
_AMOUNT_SHAPE = r"'-?[0-9]+(\.[0-9]{1,9})?'"


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, {_TS_SHAPE}) "
            f"THEN try_strptime(replace({c}, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END")


def _amount(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_AMOUNT_SHAPE}) THEN TRY_CAST({c} AS DECIMAL(28,9)) END"


def _token(c: str, null_as: str = "NULL") -> str:
    return (f"CASE WHEN {c} IS NULL THEN {null_as} "
            f"WHEN lower({c}) IN ('true','t','1','yes','y') THEN true "
            f"WHEN lower({c}) IN ('false','f','0','no','n') THEN false END")


def _blank(c: str) -> str:
    return f"NULLIF(trim({c}, ' '), '')"


def _part(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN '-' ELSE CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR) END"


def _ts_part(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '-' ELSE CAST(length(CAST(epoch_us({c}) AS VARCHAR)) AS VARCHAR) "
            f"|| ':' || CAST(epoch_us({c}) AS VARCHAR) END")


STAGED_PROVIDER_COLUMNS = ("provider_id", "npi", "first_name", "last_name", "city", "state", "phone_sha256",
                           "email_sha256", "is_active", "created_at", "updated_at")
STAGED_CRM_COLUMNS = ("crm_provider_id", "npi", "first_name", "last_name", "city", "state", "email_sha256",
                      "phone_sha256", "program_id", "current_cycle_start_date", "current_cycle_end_date",
                      "current_subscription_status", "is_frozen", "frozen_from_date", "frozen_to_date",
                      "created_at", "updated_at")


def _latest_order(columns, keys, by) -> str:
    """ORDER BY of the latest row per key: ``by`` then the other columns, each descending, NULL last."""
    rest = [c for c in columns if c not in keys and c not in by]
    return ", ".join(f"{c} DESC NULLS LAST" for c in (*by, *rest))


def _digest(parts: list[str]) -> str:
    return "md5(" + " || ';' || ".join(parts) + ")"


TYPED_PAYMENTS = f"""
SELECT payment_id, order_id, provider_id,
  {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at,
  {_ts('payment_date')} AS payment_date, {_ts('posting_date')} AS posting_date,
  {_amount('copay_amount')} AS copay_amount, {_amount('insurance_amount')} AS insurance_amount,
  {_amount('cost_amount')} AS cost_amount, {_amount('total_amount')} AS total_amount,
  {_amount('profit_amount')} AS profit_amount,
  payer_type, payment_method, status, {_token('is_refund', 'false')} AS is_refund, gcs_uri
FROM payments_raw
"""

_PREFERENCE = """created_at DESC NULLS LAST, gcs_uri DESC NULLS LAST, order_id ASC NULLS FIRST,
  provider_id ASC NULLS FIRST, payment_date ASC NULLS FIRST, posting_date ASC NULLS FIRST,
  copay_amount ASC NULLS FIRST, insurance_amount ASC NULLS FIRST, cost_amount ASC NULLS FIRST,
  total_amount ASC NULLS FIRST, profit_amount ASC NULLS FIRST, payer_type ASC NULLS FIRST,
  payment_method ASC NULLS FIRST, status ASC NULLS FIRST, is_refund ASC NULLS FIRST"""

STAGED_PAYMENTS_SQL = f"""
SELECT payment_id, order_id, provider_id, created_at, updated_at, payment_date, posting_date, copay_amount,
  insurance_amount, cost_amount, total_amount, profit_amount, payer_type, payment_method, status, is_refund, gcs_uri
FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id, updated_at ORDER BY {_PREFERENCE}) AS rn
  FROM ({TYPED_PAYMENTS}) t WHERE payment_id IS NOT NULL AND updated_at IS NOT NULL
) WHERE rn = 1
"""

_FAIL_COLUMNS = [(c, _ts(c)) for c in ("created_at", "updated_at", "payment_date", "posting_date")] + \
    [(c, _amount(c)) for c in ("copay_amount", "insurance_amount", "cost_amount", "total_amount", "profit_amount")] + \
    [("is_refund", _token("is_refund", "false"))]

PAYMENT_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT payment_id, gcs_uri, '{c}' AS column_name, {c} AS raw_value FROM payments_raw "
    f"WHERE {c} IS NOT NULL AND ({expr}) IS NULL"
    for c, expr in _FAIL_COLUMNS)

STAGED_PROVIDERS_SQL = f"""
SELECT provider_id, {_blank('npi')} AS npi, {_blank('first_name')} AS first_name, {_blank('last_name')} AS last_name,
  {_blank('city')} AS city, {_blank('state')} AS state,
  CASE WHEN trim(phone, ' ') <> '' THEN sha256(regexp_replace(phone, '[^0-9]', '', 'g')) END AS phone_sha256,
  CASE WHEN lower(trim(email, ' ')) <> '' THEN sha256(lower(trim(email, ' '))) END AS email_sha256,
  {_token('is_active')} AS is_active,
  strptime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_at, strptime(updated_at, '%Y-%m-%dT%H:%M:%S') AS updated_at
FROM providers_raw
"""


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(trim({c}, ' '), '%Y-%m-%d') AS DATE) END")


STAGED_CRM_PROVIDERS_SQL = f"""
SELECT crm_provider_id, {_blank('npi')} AS npi, {_blank('first_name')} AS first_name,
  {_blank('last_name')} AS last_name, {_blank('city')} AS city, {_blank('state')} AS state,
  CASE WHEN lower(trim(email, ' ')) <> '' THEN sha256(lower(trim(email, ' '))) END AS email_sha256,
  CASE WHEN trim(phone, ' ') <> '' THEN sha256(regexp_replace(phone, '[^0-9]', '', 'g')) END AS phone_sha256,
  trim(current_order_id, ' ') AS program_id,
  {_date('current_cycle_start_date')} AS current_cycle_start_date,
  {_date('current_cycle_end_date')} AS current_cycle_end_date,
  CASE WHEN upper(trim(current_subscription_status, ' ')) = 'PAUSED' THEN 'FROZEN'
       ELSE upper(trim(current_subscription_status, ' ')) END AS current_subscription_status,
  {_token('is_frozen')} AS is_frozen,
  {_date('frozen_from_date')} AS frozen_from_date, {_date('frozen_to_date')} AS frozen_to_date,
  strptime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_at, strptime(updated_at, '%Y-%m-%dT%H:%M:%S') AS updated_at
FROM (SELECT DISTINCT * FROM crm_providers_raw)
"""

STAGED_PROGRAMS_SQL = f"""
SELECT program_id, order_type, program_name, cycle_length_months, program_category, grace_period_days,
  is_auto_renew, is_active, created_at, updated_at
FROM (
  SELECT trim(order_type_id, ' ') AS program_id, order_type, program_name,
    TRY_CAST(trim(cycle_length_months, ' ') AS BIGINT) AS cycle_length_months, program_category,
    TRY_CAST(trim(grace_period_days, ' ') AS BIGINT) AS grace_period_days,
    {_token('is_auto_renew')} AS is_auto_renew, {_token('is_active')} AS is_active,
    strptime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_at, strptime(updated_at, '%Y-%m-%dT%H:%M:%S') AS updated_at
    FROM (SELECT DISTINCT * FROM order_types_raw)
) QUALIFY row_number() OVER (PARTITION BY program_id ORDER BY updated_at DESC NULLS LAST,
    created_at DESC NULLS LAST, order_type DESC NULLS LAST, program_name DESC NULLS LAST,
    cycle_length_months DESC NULLS LAST, program_category DESC NULLS LAST, grace_period_days DESC NULLS LAST,
    is_auto_renew DESC NULLS LAST, is_active DESC NULLS LAST) = 1
"""

_PAY_NN = ("payment_id", "order_id", "provider_id", "created_at", "updated_at", "payment_date", "total_amount",
           "profit_amount", "payer_type", "status", "is_refund")
_PROV_NN = ("provider_id", "npi", "updated_at")

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'payments_raw' AS table_name, '{c}' AS column_name, payment_id AS record_id, gcs_uri "
     f"FROM payments_raw WHERE {c} IS NULL OR {c} = ''" for c in _PAY_NN]
    + [f"SELECT 'providers_raw', '{c}', provider_id, CAST(NULL AS VARCHAR) FROM providers_raw "
       f"WHERE {c} IS NULL OR {c} = ''" for c in _PROV_NN])

_LATEST_PROVIDERS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY {_latest_order(
      STAGED_PROVIDER_COLUMNS, ["provider_id"], ["updated_at", "created_at"])}) AS rn
  FROM ({STAGED_PROVIDERS_SQL}) s
) WHERE rn = 1
"""

CHECK_UNIQUE_PROVIDERS_SQL = f"""
WITH latest AS ({_LATEST_PROVIDERS}),
cells AS (SELECT 'provider_id' AS column_name, provider_id AS value FROM latest
          UNION ALL SELECT 'npi', npi FROM latest)
SELECT column_name, value, count(*) AS occurrences FROM cells WHERE value IS NOT NULL
GROUP BY column_name, value HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'payer_type' AS column_name, payer_type AS value FROM payments_raw
  WHERE payer_type IS NOT NULL AND payer_type NOT IN ('PATIENT', 'INSURANCE', 'OTHER')
  UNION ALL SELECT 'payment_method', payment_method FROM payments_raw
  WHERE payment_method IS NOT NULL AND payment_method NOT IN ('CARD', 'ACH', 'CHECK', 'CASH', 'PORTAL')
  UNION ALL SELECT 'status', status FROM payments_raw
  WHERE status IS NOT NULL AND status NOT IN ('CAPTURED', 'PENDING', 'REFUNDED', 'VOIDED')
) GROUP BY column_name, value
"""

CHECK_AMOUNT_BALANCE_SQL = f"""
WITH s AS ({STAGED_PAYMENTS_SQL}),
z AS (SELECT payment_id, updated_at, coalesce(copay_amount, 0) AS c, coalesce(insurance_amount, 0) AS i,
             coalesce(cost_amount, 0) AS k, coalesce(total_amount, 0) AS t, coalesce(profit_amount, 0) AS p FROM s)
SELECT payment_id, updated_at, 'total_amount' AS column_name, CAST(t AS DECIMAL(38,9)) AS lhs,
       CAST(c + i AS DECIMAL(38,9)) AS rhs FROM z WHERE t <> c + i
UNION ALL
SELECT payment_id, updated_at, 'profit_amount', CAST(p AS DECIMAL(38,9)), CAST(t - k AS DECIMAL(38,9))
FROM z WHERE p <> t - k
"""

CHECK_UPDATED_NOT_BEFORE_CREATED_SQL = f"""
SELECT 'payments_raw' AS table_name, payment_id AS record_id, created_at, updated_at
FROM ({STAGED_PAYMENTS_SQL}) s WHERE updated_at < created_at
UNION ALL
SELECT 'providers_raw', provider_id, created_at, updated_at FROM ({STAGED_PROVIDERS_SQL}) p
WHERE updated_at < created_at
"""

_FINAL_ATTEMPTS = """
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY gcs_generation
    ORDER BY CASE status WHEN 'SUCCESS' THEN 0 WHEN 'FAILED' THEN 1 ELSE 2 END,
             finished_at DESC NULLS LAST, started_at DESC NULLS LAST, load_job_id DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM ingestion_log)
) WHERE rn = 1
"""

INGESTION_LOG_LATEST_STATE_SQL = f"""
SELECT gcs_generation, file_type, file_date, source_path, gcs_uri, gcs_md5, gcs_size_bytes, load_job_id,
  started_at, finished_at, status, error_message
FROM ({_FINAL_ATTEMPTS})
"""

INGESTION_HEALTH_BY_DAY_SQL = f"""
SELECT file_type, file_date,
  count(DISTINCT source_path) AS files,
  count(DISTINCT CASE WHEN status = 'SUCCESS' THEN source_path END) AS loaded_files,
  CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_attempts,
  CAST(count(*) FILTER (WHERE status = 'UPLOADED') AS BIGINT) AS stuck_attempts,
  count(DISTINCT CASE WHEN gcs_size_bytes = 0 THEN source_path END) AS empty_files,
  CAST(coalesce(sum(CASE WHEN status = 'SUCCESS' THEN gcs_size_bytes END), 0) AS BIGINT) AS bytes_loaded
FROM ({_FINAL_ATTEMPTS}) GROUP BY file_type, file_date
"""

SELECT_NEW_FILES_SQL = """
WITH rows AS (SELECT DISTINCT * FROM ingestion_log),
pending AS (
  SELECT * FROM rows r WHERE NOT EXISTS (
    SELECT 1 FROM rows d WHERE d.status = 'SUCCESS' AND d.source_path = r.source_path AND d.gcs_md5 = r.gcs_md5)),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY source_path, gcs_md5
    ORDER BY started_at DESC NULLS LAST, CASE WHEN status = 'UPLOADED' THEN 0 ELSE 1 END DESC,
             finished_at DESC NULLS LAST, gcs_generation DESC) AS rn
  FROM pending)
SELECT r.source_path, r.gcs_md5, r.gcs_uri,
  (SELECT count(DISTINCT p.gcs_generation) FROM pending p
   WHERE p.source_path = r.source_path AND p.gcs_md5 = r.gcs_md5) AS attempts,
  r.status AS last_status
FROM ranked r WHERE rn = 1
"""

_LATEST_VERSION = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, {_PREFERENCE}) AS rn_latest
  FROM ({TYPED_PAYMENTS}) t
  WHERE payment_id IS NOT NULL AND updated_at IS NOT NULL AND updated_at < CUTOFF_BOUND
) WHERE rn_latest = 1
"""

_FACT_SELECT = """
SELECT payment_id, order_id, provider_id, payment_date AS payment_datetime, CAST(payment_date AS DATE) AS payment_date,
  posting_date, copay_amount, insurance_amount, total_amount, cost_amount, profit_amount, payer_type, payment_method,
  status, is_refund
"""

PAYMENT_FACT_AS_OF_SQL = _FACT_SELECT + "FROM (" + _LATEST_VERSION.replace(
    "CUTOFF_BOUND", "TIMESTAMP '2026-01-01 00:00:00'") + ")"

CURRENT_PAYMENT_FACT_SQL = _FACT_SELECT + "FROM (" + _LATEST_VERSION.replace(
    "CUTOFF_BOUND", "TIMESTAMP '9999-12-31 00:00:00'") + ")"

_FIN = ("copay_amount", "insurance_amount", "total_amount", "cost_amount", "profit_amount")


def _changes(payload: tuple[str, ...], digest: str) -> str:
    prev = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in payload)
    return f"""
SELECT payment_id, ldts, {', '.join(payload)}, hash_diff FROM (
  SELECT payment_id, updated_at AS ldts, {', '.join(payload)}, {digest} AS hash_diff,
    row_number() OVER w AS pos, ({prev}) AS changed
  FROM ({STAGED_PAYMENTS_SQL}) s
  WINDOW w AS (PARTITION BY payment_id ORDER BY updated_at)
) WHERE pos = 1 OR changed
"""


SAT_PAYMENT_FINANCIALS_SQL = _changes(_FIN, _digest([_part(c) for c in _FIN]))

_CTX = ("payment_date", "posting_date", "status", "payment_method", "payer_type", "is_refund")
SAT_PAYMENT_CONTEXT_SQL = _changes(
    _CTX, _digest([_ts_part("payment_date"), _ts_part("posting_date")] + [_part(c) for c in _CTX[2:]]))

SAT_PAYMENT_TECHNICAL_SQL = _changes(("created_at", "gcs_uri"),
                                     _digest([_ts_part("created_at"), _part("gcs_uri")]))

PAYMENT_FINANCIALS_SCD2_SQL = f"""
SELECT payment_id, ldts AS valid_from,
  coalesce(lead(ldts) OVER (PARTITION BY payment_id ORDER BY ldts), TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
  lead(ldts) OVER (PARTITION BY payment_id ORDER BY ldts) IS NULL AS is_current,
  {', '.join(_FIN)}
FROM ({SAT_PAYMENT_FINANCIALS_SQL})
"""

CURRENT_PAYMENT_FINANCIALS_SQL = f"""
SELECT payment_id, valid_from, {', '.join(_FIN)} FROM ({PAYMENT_FINANCIALS_SCD2_SQL}) WHERE is_current
"""

VAULT_LINKS_SQL = f"""
WITH s AS ({STAGED_PAYMENTS_SQL}),
pairs AS (
  SELECT 'payment_order' AS link, payment_id, order_id AS other_key, min(updated_at) AS ldts FROM s
  WHERE order_id IS NOT NULL GROUP BY payment_id, order_id
  UNION ALL
  SELECT 'payment_provider', payment_id, provider_id, min(updated_at) FROM s
  WHERE provider_id IS NOT NULL GROUP BY payment_id, provider_id)
SELECT link, payment_id, other_key, {_digest([_part('payment_id'), _part('other_key')])} AS link_hash_key, ldts
FROM pairs
"""

VAULT_HUBS_SQL = f"""
WITH s AS ({STAGED_PAYMENTS_SQL}),
keys AS (
  SELECT 'payment' AS hub, payment_id AS business_key, updated_at AS ldts FROM s
  UNION ALL SELECT 'order', order_id, updated_at FROM s
  UNION ALL SELECT 'provider', provider_id, updated_at FROM s
  UNION ALL SELECT 'provider', provider_id, strptime(updated_at, '%Y-%m-%dT%H:%M:%S') FROM providers_raw)
SELECT hub, business_key, {_digest([_part('business_key')])} AS hash_key, min(ldts) AS ldts
FROM keys WHERE business_key IS NOT NULL GROUP BY hub, business_key
"""

PROVIDER_DAILY_METRICS_SQL = f"""
SELECT provider_id, payment_date, count(*) AS payments_count, count(DISTINCT order_id) AS orders_count,
  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,9)) AS revenue,
  CAST(coalesce(sum(profit_amount), 0) AS DECIMAL(38,9)) AS profit,
  CAST(count(*) FILTER (WHERE is_refund) AS BIGINT) AS refunds_count,
  CAST(coalesce(sum(total_amount) FILTER (WHERE is_refund), 0) AS DECIMAL(38,9)) AS refund_amount
FROM ({CURRENT_PAYMENT_FACT_SQL}) f
WHERE provider_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY provider_id, payment_date
"""

# Query name -> DuckDB SQL over the raw tables.
DUCKDB_SQL = {
    "stage_payments": STAGED_PAYMENTS_SQL,
    "payment_parse_failures": PAYMENT_PARSE_FAILURES_SQL,
    "stage_providers": STAGED_PROVIDERS_SQL,
    "stage_crm_providers": STAGED_CRM_PROVIDERS_SQL,
    "stage_programs": STAGED_PROGRAMS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique_providers": CHECK_UNIQUE_PROVIDERS_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_amount_balance": CHECK_AMOUNT_BALANCE_SQL,
    "check_updated_not_before_created": CHECK_UPDATED_NOT_BEFORE_CREATED_SQL,
    "payment_fact_as_of": PAYMENT_FACT_AS_OF_SQL,
    "sat_payment_financials": SAT_PAYMENT_FINANCIALS_SQL,
    "sat_payment_context": SAT_PAYMENT_CONTEXT_SQL,
    "sat_payment_technical": SAT_PAYMENT_TECHNICAL_SQL,
    "payment_financials_scd2": PAYMENT_FINANCIALS_SCD2_SQL,
    "current_payment_financials": CURRENT_PAYMENT_FINANCIALS_SQL,
    "vault_links": VAULT_LINKS_SQL,
    "vault_hubs": VAULT_HUBS_SQL,
    "provider_daily_metrics": PROVIDER_DAILY_METRICS_SQL,
}


# Providers and subscriptions.

_ATTRS = ("first_name", "last_name", "city", "state", "email_sha256", "phone_sha256")


def _sides(bound: str | None) -> str:
    where = f"WHERE updated_at < {bound}" if bound else ""
    return f"""
e_latest AS (SELECT * FROM ({STAGED_PROVIDERS_SQL}) x {where}
             QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY {_latest_order(
                 STAGED_PROVIDER_COLUMNS, ["provider_id"], ["updated_at", "created_at"])}) = 1),
c_latest AS (SELECT * FROM ({STAGED_CRM_PROVIDERS_SQL}) y {where}
             QUALIFY row_number() OVER (PARTITION BY crm_provider_id ORDER BY {_latest_order(
                 STAGED_CRM_COLUMNS, ["crm_provider_id"], ["updated_at", "created_at"])}) = 1),
e1 AS (SELECT * FROM e_latest WHERE npi IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY npi ORDER BY updated_at DESC NULLS LAST, provider_id) = 1),
c1 AS (SELECT * FROM c_latest WHERE npi IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY npi ORDER BY updated_at DESC NULLS LAST, crm_provider_id) = 1),
matched AS (SELECT coalesce(e1.npi, c1.npi) AS npi, e1.provider_id, c1.crm_provider_id,
                   {', '.join(f'e1.{a} AS e_{a}, c1.{a} AS c_{a}' for a in _ATTRS)},
                   e1.updated_at AS e_updated_at, c1.updated_at AS c_updated_at,
                   e1.npi IS NOT NULL AS in_export, c1.npi IS NOT NULL AS in_crm
            FROM e1 FULL OUTER JOIN c1 ON e1.npi = c1.npi)"""


def _conform_select() -> str:
    attrs = ",\n  ".join(
        f"CASE WHEN NOT in_crm THEN e_{a} WHEN NOT in_export THEN c_{a} "
        f"WHEN c_updated_at > e_updated_at THEN coalesce(c_{a}, e_{a}) ELSE coalesce(e_{a}, c_{a}) END AS {a}"
        for a in _ATTRS)
    return f"SELECT npi, provider_id, crm_provider_id,\n  {attrs},\n  in_export, in_crm FROM matched"


CONFORM_PROVIDERS_SQL = "WITH " + _sides(None) + "\n" + _conform_select()

PROVIDER_SOURCE_CONFLICTS_SQL = "WITH " + _sides(None) + f"""
, d AS (SELECT *, list_filter([{', '.join(
    f"CASE WHEN e_{a} IS NOT NULL AND c_{a} IS NOT NULL AND e_{a} <> c_{a} THEN '{a}' END" for a in sorted(_ATTRS))}],
    lambda x: x IS NOT NULL) AS diffs FROM matched)
SELECT npi, provider_id, crm_provider_id,
  CASE WHEN NOT in_crm THEN 'EXPORT_ONLY' WHEN NOT in_export THEN 'CRM_ONLY' ELSE 'CONFLICT' END AS issue,
  CASE WHEN in_export AND in_crm THEN diffs ELSE []::VARCHAR[] END AS differing_columns
FROM d WHERE NOT in_crm OR NOT in_export OR len(diffs) > 0
"""


def _mapped_rows(bound: str | None) -> str:
    """CTEs up to ``rows``: staged CRM rows (before ``bound``) with their export provider id."""
    where = f"WHERE c.updated_at < {bound}" if bound else ""
    return "WITH " + _sides(bound) + f""",
conformed AS ({_conform_select()}),
rows AS (SELECT c.*, m.provider_id FROM ({STAGED_CRM_PROVIDERS_SQL}) c
         JOIN conformed m ON c.npi = m.npi AND m.provider_id IS NOT NULL {where})"""


_AS_OF = "DATE '2026-07-01'"
# Latest CRM row of a cycle: greatest updated_at, then program_id, then the other columns.
_CYCLE_ROW_ORDER = _latest_order((*STAGED_CRM_COLUMNS, "provider_id"), ["provider_id", "current_cycle_start_date"],
                                 ["updated_at", "program_id"])

def _cycle_ctes(as_of: str) -> str:
    """CTEs ending in ``cycles``: CRM rows before ``as_of`` mapped to providers, evaluated at ``as_of``."""
    return _mapped_rows(f"CAST({as_of} AS TIMESTAMP)") + f""",
latest AS (SELECT provider_id, current_cycle_start_date AS cycle_start_date, program_id,
                  current_cycle_end_date AS cycle_end_date, current_subscription_status AS latest_status,
                  frozen_to_date AS latest_frozen_to
           FROM rows WHERE current_cycle_start_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY provider_id, current_cycle_start_date
                                      ORDER BY {_CYCLE_ROW_ORDER}) = 1),
cancels AS (SELECT provider_id, current_cycle_start_date AS cycle_start_date, CAST(min(updated_at) AS DATE) AS cd
            FROM rows WHERE current_subscription_status = 'CANCELLED' AND current_cycle_start_date IS NOT NULL
            GROUP BY ALL),
base AS (SELECT l.*, p.cycle_length_months, p.grace_period_days, k.cd,
           row_number() OVER w AS cycle_number, lead(l.cycle_start_date) OVER w AS next_cycle_start_date,
           l.cycle_end_date + CAST(p.grace_period_days AS INTEGER) AS grace_end_date
         FROM latest l LEFT JOIN cancels k USING (provider_id, cycle_start_date)
         LEFT JOIN ({STAGED_PROGRAMS_SQL}) p USING (program_id)
         WINDOW w AS (PARTITION BY l.provider_id ORDER BY l.cycle_start_date)),
decided AS (SELECT *, CASE
    WHEN cd IS NOT NULL THEN 'CANCELLED'
    WHEN coalesce(next_cycle_start_date <= grace_end_date, false) THEN 'RENEWED'
    WHEN coalesce(latest_status = 'FROZEN' AND latest_frozen_to IS NULL, false) THEN 'FROZEN'
    WHEN next_cycle_start_date IS NOT NULL OR coalesce({as_of} > grace_end_date, false) THEN 'CHURNED'
    ELSE 'OPEN' END AS outcome FROM base),
cycles AS (
SELECT provider_id, CAST(cycle_number AS BIGINT) AS cycle_number, program_id, cycle_length_months,
  grace_period_days, cycle_start_date, cycle_end_date, grace_end_date, next_cycle_start_date,
  CASE WHEN cycle_number = 1 THEN 'NEW'
       WHEN lag(outcome) OVER (PARTITION BY provider_id ORDER BY cycle_start_date) IN ('CHURNED', 'CANCELLED')
       THEN 'REACTIVATED' ELSE 'RENEWAL' END AS start_event,
  outcome,
  CASE WHEN outcome = 'CANCELLED' THEN cd WHEN outcome = 'CHURNED' THEN grace_end_date + 1 END AS churn_date
FROM decided)"""


_CYCLE_CTES = _cycle_ctes(_AS_OF)
SUBSCRIPTION_CYCLES_SQL = _CYCLE_CTES + "\nSELECT * FROM cycles"


SUBSCRIPTION_EVENTS_SQL = _mapped_rows(None) + """,
implied AS (
  SELECT provider_id, current_cycle_start_date AS cycle_start_date, 'OPEN' AS event_type,
         current_cycle_start_date AS event_date, updated_at FROM rows
  UNION ALL SELECT provider_id, current_cycle_start_date, 'PAUSE', frozen_from_date, updated_at FROM rows
  WHERE frozen_from_date IS NOT NULL
  UNION ALL SELECT provider_id, current_cycle_start_date, 'RESUME', frozen_to_date, updated_at FROM rows
  WHERE frozen_to_date IS NOT NULL
  UNION ALL SELECT provider_id, current_cycle_start_date, 'CANCEL', CAST(updated_at AS DATE), updated_at FROM rows
  WHERE current_subscription_status = 'CANCELLED'),
programs AS (SELECT provider_id, current_cycle_start_date AS cycle_start_date, program_id FROM rows
             QUALIFY row_number() OVER (PARTITION BY provider_id, current_cycle_start_date
                                        ORDER BY CYCLE_ROW_ORDER) = 1)
SELECT i.provider_id, i.cycle_start_date, i.event_type, i.event_date, p.program_id, min(i.updated_at) AS ldts
FROM implied i LEFT JOIN programs p
  ON i.provider_id = p.provider_id AND i.cycle_start_date IS NOT DISTINCT FROM p.cycle_start_date
GROUP BY ALL
"""

SUBSCRIPTION_EVENTS_SQL = SUBSCRIPTION_EVENTS_SQL.replace("CYCLE_ROW_ORDER", _CYCLE_ROW_ORDER)

PROVIDER_PROGRAM_LINK_SQL = _mapped_rows(None) + f"""
SELECT provider_id, program_id, {_digest([_part('provider_id'), _part('program_id')])} AS link_hash_key,
  min(updated_at) AS ldts
FROM rows WHERE program_id IS NOT NULL GROUP BY provider_id, program_id
"""

DIM_PROGRAM_CYCLE_SQL = f"""
WITH cycles AS ({SUBSCRIPTION_CYCLES_SQL}),
used AS (SELECT program_id, count(DISTINCT provider_id) AS n FROM cycles WHERE program_id IS NOT NULL GROUP BY ALL)
SELECT p.program_id, order_type, program_name, cycle_length_months, grace_period_days, is_auto_renew, is_active,
  coalesce(u.n, 0) AS providers_count
FROM ({STAGED_PROGRAMS_SQL}) p LEFT JOIN used u USING (program_id)
"""

_IN_CYCLE_CTE = f"""
fact AS ({CURRENT_PAYMENT_FACT_SQL}),
in_cycle AS (
SELECT f.payment_id, f.provider_id, c.cycle_number, f.order_id, f.payment_date, f.total_amount, f.profit_amount,
  f.copay_amount, f.insurance_amount, f.is_refund
FROM fact f JOIN cycles c ON f.provider_id = c.provider_id AND f.payment_date >= c.cycle_start_date
  AND f.payment_date < coalesce(least(c.cycle_end_date, c.next_cycle_start_date), c.cycle_end_date)
WHERE f.provider_id IS NOT NULL AND f.payment_date IS NOT NULL)"""

PAYMENTS_IN_CYCLE_SQL = _CYCLE_CTES + ",\n" + _IN_CYCLE_CTE + "\nSELECT * FROM in_cycle"


_PROFILE = ("npi", "first_name", "last_name", "city", "state", "email_sha256", "phone_sha256", "is_active")

PROVIDER_PROFILE_HISTORY_SQL = f"""
WITH ordered AS (
  SELECT *, row_number() OVER w AS pos,
    ({' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _PROFILE)}) AS changed
  FROM ({STAGED_PROVIDERS_SQL}) s
  WINDOW w AS (PARTITION BY provider_id ORDER BY updated_at ASC NULLS FIRST, created_at ASC NULLS FIRST,
               {', '.join(f'{c} ASC NULLS FIRST' for c in _PROFILE)})),
kept AS (SELECT * FROM ordered WHERE pos = 1 OR changed
         QUALIFY row_number() OVER (PARTITION BY provider_id, updated_at ORDER BY pos DESC) = 1)
SELECT provider_id, updated_at AS valid_from,
  coalesce(lead(updated_at) OVER (PARTITION BY provider_id ORDER BY updated_at), TIMESTAMP '9999-12-31 00:00:00')
    AS valid_to,
  lead(updated_at) OVER (PARTITION BY provider_id ORDER BY updated_at) IS NULL AS is_current,
  {', '.join(_PROFILE)}
FROM kept
"""

DUCKDB_SQL.update({
    "conform_providers": CONFORM_PROVIDERS_SQL,
    "provider_source_conflicts": PROVIDER_SOURCE_CONFLICTS_SQL,
    "subscription_cycles": SUBSCRIPTION_CYCLES_SQL,
    "subscription_events": SUBSCRIPTION_EVENTS_SQL,
    "provider_program_link": PROVIDER_PROGRAM_LINK_SQL,
    "dim_program_cycle": DIM_PROGRAM_CYCLE_SQL,
    "payments_in_cycle": PAYMENTS_IN_CYCLE_SQL,
    "provider_profile_history": PROVIDER_PROFILE_HISTORY_SQL,
})


# Monthly history and its risk view, as of 2026-07-01 (last month June 2026).
_HISTORY_CTES = _CYCLE_CTES + ",\n" + _IN_CYCLE_CTE + f""",
names AS (SELECT * FROM ({CONFORM_PROVIDERS_SQL}) WHERE provider_id IS NOT NULL),
freezes AS (SELECT DISTINCT provider_id, current_cycle_start_date AS cycle_start_date, frozen_from_date, frozen_to_date
            FROM rows WHERE frozen_from_date IS NOT NULL AND current_cycle_start_date IS NOT NULL),
bounded AS (SELECT *, least(DATE '2026-06-01',
                            (date_trunc('month', next_cycle_start_date) - INTERVAL 1 MONTH)::DATE,
                            date_trunc('month', churn_date)::DATE) AS end_m FROM cycles),
months AS (SELECT *, unnest(generate_series(date_trunc('month', cycle_start_date)::DATE, end_m,
                                            INTERVAL 1 MONTH))::DATE AS period_month
           FROM bounded WHERE date_trunc('month', cycle_start_date)::DATE <= end_m),
evald AS (SELECT *, last_day(period_month) AS eval_date FROM months),
flags AS (SELECT m.provider_id, m.period_month,
            bool_or(f.frozen_from_date <= m.eval_date AND (f.frozen_to_date IS NULL OR f.frozen_to_date > m.eval_date))
              AS frozen_at_eval,
            bool_or(date_trunc('month', f.frozen_from_date)::DATE = m.period_month) AS freeze_began
          FROM evald m JOIN freezes f ON m.provider_id = f.provider_id AND m.cycle_start_date = f.cycle_start_date
          GROUP BY ALL),
month_states AS (
  SELECT m.*, coalesce(churn_date <= eval_date, false) AS churned,
    coalesce(fl.frozen_at_eval, false) AS frozen_at_eval, coalesce(fl.freeze_began, false) AS freeze_began
  FROM evald m LEFT JOIN flags fl USING (provider_id, period_month)),
graced AS (SELECT *, (NOT churned) AND coalesce(cycle_end_date < eval_date AND eval_date <= grace_end_date, false)
                     AS is_in_grace_period FROM month_states),
cyc_rev AS (SELECT g.provider_id, g.period_month, sum(i.total_amount) AS rev, sum(i.profit_amount) AS profit
            FROM graced g JOIN in_cycle i ON g.provider_id = i.provider_id AND g.cycle_number = i.cycle_number
              AND i.payment_date <= g.eval_date GROUP BY ALL),
life_rev AS (SELECT g.provider_id, g.period_month, sum(f.total_amount) AS rev
             FROM graced g JOIN fact f ON g.provider_id = f.provider_id AND f.payment_date <= g.eval_date
             WHERE f.payment_date IS NOT NULL GROUP BY ALL),
history AS (
  SELECT g.provider_id,
    CASE WHEN n.first_name IS NULL AND n.last_name IS NULL THEN NULL
         ELSE concat_ws(' ', n.first_name, n.last_name) END AS provider_name,
    n.npi, n.state, p.program_name, g.cycle_length_months, g.period_month,
    CASE WHEN date_trunc('month', churn_date)::DATE = period_month AND outcome = 'CANCELLED' THEN 'CANCELLED'
         WHEN date_trunc('month', churn_date)::DATE = period_month AND outcome = 'CHURNED' THEN 'EXPIRED'
         WHEN date_trunc('month', g.cycle_start_date)::DATE = period_month THEN start_event
         WHEN freeze_began THEN 'FROZEN'
         WHEN date_trunc('month', g.cycle_end_date)::DATE = period_month THEN 'EXPIRING_THIS_MONTH'
         WHEN is_in_grace_period THEN 'UP_FOR_RENEWAL' END AS subscription_event_type,
    CASE WHEN churned AND outcome = 'CANCELLED' THEN 'CANCELLED' WHEN churned THEN 'EXPIRED'
         WHEN frozen_at_eval THEN 'FROZEN' ELSE 'ACTIVE' END AS subscription_status,
    is_in_grace_period, CAST(g.cycle_end_date - g.eval_date AS BIGINT) AS days_to_cycle_end,
    g.cycle_start_date AS current_cycle_start_date, g.cycle_end_date AS current_cycle_end_date,
    CAST(coalesce(cr.rev, 0) AS DECIMAL(38,9)) AS cycle_revenue,
    CAST(coalesce(lr.rev, 0) AS DECIMAL(38,9)) AS lifetime_revenue,
    CAST(coalesce(cr.profit, 0) AS DECIMAL(38,9)) AS cycle_profit
  FROM graced g
  LEFT JOIN cyc_rev cr USING (provider_id, period_month)
  LEFT JOIN life_rev lr USING (provider_id, period_month)
  LEFT JOIN names n ON n.provider_id = g.provider_id
  LEFT JOIN ({STAGED_PROGRAMS_SQL}) p ON p.program_id = g.program_id),
scores AS (SELECT provider_id, period_month, churn_probability FROM churn_scores
           QUALIFY row_number() OVER (PARTITION BY provider_id, period_month
                                      ORDER BY scored_at DESC NULLS LAST, churn_probability DESC NULLS LAST,
                                               model_version DESC NULLS LAST) = 1),
churn_months AS (SELECT DISTINCT provider_id, date_trunc('month', churn_date)::DATE AS period_month FROM cycles
                 WHERE churn_date IS NOT NULL),
risk AS (
  SELECT h.*, s.churn_probability,
    CASE WHEN s.churn_probability >= 0 AND s.churn_probability < 0.15 THEN '<15%'
         WHEN s.churn_probability >= 0.15 AND s.churn_probability < 0.35 THEN '15–35%'
         WHEN s.churn_probability >= 0.35 AND s.churn_probability <= 0.60 THEN '35–60%'
         WHEN s.churn_probability > 0.60 AND s.churn_probability <= 1 THEN '>60%' END AS churn_probability_band,
    CASE WHEN cm.provider_id IS NOT NULL THEN 'CHURNED'
         WHEN h.is_in_grace_period OR h.subscription_status = 'FROZEN' OR coalesce(s.churn_probability > 0.60, false)
         THEN 'AT_RISK' ELSE 'ACTIVE' END AS churn_label
  FROM history h
  LEFT JOIN scores s USING (provider_id, period_month)
  LEFT JOIN churn_months cm USING (provider_id, period_month)),
risk_banded AS (
  SELECT provider_id, period_month, provider_name, npi, state, program_name, cycle_length_months,
    subscription_event_type, subscription_status, is_in_grace_period, days_to_cycle_end, current_cycle_start_date,
    current_cycle_end_date, cycle_revenue, lifetime_revenue, churn_probability, churn_probability_band, churn_label,
    CAST(cycle_profit AS DOUBLE) * CASE WHEN churn_label = 'CHURNED' THEN 1.0 ELSE churn_probability END
      AS lost_profit_expected
  FROM risk)"""

PROVIDER_SUBSCRIPTION_HISTORY_SQL = _HISTORY_CTES + """
SELECT provider_id, provider_name, npi, state, program_name, cycle_length_months, period_month,
  subscription_event_type, subscription_status, is_in_grace_period, days_to_cycle_end, current_cycle_start_date,
  current_cycle_end_date, cycle_revenue, lifetime_revenue FROM history"""

RISK_BANDED_HISTORY_SQL = _HISTORY_CTES + "\nSELECT * FROM risk_banded"

_MEASURES = """count(DISTINCT provider_id) AS providers_count, count(*) AS records_count,
  coalesce(sum(lost_profit_expected), 0.0) AS total_lost_profit,
  CAST(coalesce(sum(cycle_revenue), 0) AS DECIMAL(38,9)) AS total_cycle_revenue,
  count(*) FILTER (WHERE subscription_event_type = 'NEW') AS new_subscriptions_count,
  count(*) FILTER (WHERE subscription_event_type = 'RENEWAL') AS renewals_count,
  count(*) FILTER (WHERE subscription_event_type = 'REACTIVATED') AS reactivated_subscriptions_count,
  count(*) FILTER (WHERE subscription_status = 'FROZEN') AS frozen_subscriptions_count,
  count(*) FILTER (WHERE subscription_event_type = 'UP_FOR_RENEWAL') AS up_for_renewal_count,
  count(*) FILTER (WHERE subscription_event_type = 'EXPIRING_THIS_MONTH') AS expiring_this_month_count,
  count(*) FILTER (WHERE churn_label = 'CHURNED') AS churned_providers_count,
  CASE WHEN count(DISTINCT provider_id) > 0
       THEN CAST(count(*) FILTER (WHERE churn_label = 'CHURNED') AS DOUBLE) / count(DISTINCT provider_id) END
    AS overall_churn_rate,
  count(*) FILTER (WHERE is_in_grace_period) AS providers_in_grace_period_count,
  count(*) FILTER (WHERE churn_probability_band = '>60%') AS high_risk_providers_count,
  coalesce(sum(lost_profit_expected) FILTER (WHERE churn_probability_band = '>60%'), 0.0) AS high_risk_lost_profit,
  avg(churn_probability) AS avg_churn_probability"""

HISTORY_MEASURES_BY_MONTH_SQL = _HISTORY_CTES + f"""
SELECT period_month, {_MEASURES} FROM risk_banded GROUP BY period_month"""

HISTORY_MEASURES_BY_STATE_CYCLE_SQL = _HISTORY_CTES + f"""
SELECT state, cycle_length_months, {_MEASURES} FROM risk_banded GROUP BY state, cycle_length_months"""

OVERVIEW_KPIS_SQL = _HISTORY_CTES + """
SELECT count(*) FILTER (WHERE subscription_event_type = 'NEW') AS kpi_new_subs,
  count(*) FILTER (WHERE subscription_event_type = 'RENEWAL') AS kpi_renewals,
  count(*) FILTER (WHERE subscription_event_type = 'REACTIVATED') AS kpi_reactivated,
  count(*) FILTER (WHERE subscription_status = 'FROZEN') AS kpi_frozen,
  count(*) FILTER (WHERE subscription_event_type = 'UP_FOR_RENEWAL') AS kpi_up_for_renewal,
  count(*) FILTER (WHERE subscription_event_type = 'EXPIRING_THIS_MONTH') AS kpi_expiring_this_month,
  CASE WHEN count(DISTINCT provider_id) > 0
       THEN CAST(count(*) FILTER (WHERE churn_label = 'CHURNED') AS DOUBLE) / count(DISTINCT provider_id) END
    AS kpi_churn_rate,
  coalesce(sum(lost_profit_expected), 0.0) AS kpi_lost_profit
FROM risk_banded"""

CHURN_PROBABILITY_BAND_COUNTS_SQL = _HISTORY_CTES + """
SELECT churn_probability_band,
  CAST(CASE churn_probability_band WHEN '<15%' THEN 1 WHEN '15–35%' THEN 2 WHEN '35–60%' THEN 3
       WHEN '>60%' THEN 4 END AS INTEGER) AS band_order,
  count(*) AS providers_by_band
FROM risk_banded GROUP BY churn_probability_band"""

CHURN_MONTHLY_SQL = _HISTORY_CTES + """,
monthly_pay AS (SELECT provider_id, date_trunc('month', payment_date)::DATE AS period_month,
                  sum(total_amount) AS m_rev, sum(profit_amount) AS m_profit
                FROM fact WHERE provider_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY ALL)
SELECT period_month, cycle_length_months, state, count(DISTINCT provider_id) AS providers,
  count(*) FILTER (WHERE churn_label = 'CHURNED') AS churned_rows,
  CAST(count(*) FILTER (WHERE churn_label = 'CHURNED') AS DOUBLE) / count(DISTINCT provider_id) AS churn_rate,
  CAST(coalesce(sum(cycle_revenue), 0) AS DECIMAL(38,9)) AS cycle_revenue_total,
  coalesce(sum(lost_profit_expected), 0.0) AS lost_profit_total,
  CAST(coalesce(sum(m_rev), 0) AS DECIMAL(38,9)) AS monthly_revenue,
  CAST(coalesce(sum(m_profit), 0) AS DECIMAL(38,9)) AS monthly_profit
FROM risk_banded LEFT JOIN monthly_pay USING (provider_id, period_month)
GROUP BY period_month, cycle_length_months, state"""

DUCKDB_SQL.update({
    "provider_subscription_history": PROVIDER_SUBSCRIPTION_HISTORY_SQL,
    "risk_banded_history": RISK_BANDED_HISTORY_SQL,
    "history_measures_by_month": HISTORY_MEASURES_BY_MONTH_SQL,
    "history_measures_by_state_cycle": HISTORY_MEASURES_BY_STATE_CYCLE_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "churn_probability_band_counts": CHURN_PROBABILITY_BAND_COUNTS_SQL,
    "churn_monthly": CHURN_MONTHLY_SQL,
})


# Point-in-time churn features at snapshot 2026-01-01.

_S = "DATE '2026-01-01'"
_S_TS = "TIMESTAMP '2026-01-01 00:00:00'"
_FEATURE_CTES = _cycle_ctes(_S) + f""",
fact_s AS (SELECT * FROM ({_FACT_SELECT} FROM ({_LATEST_VERSION.replace("CUTOFF_BOUND", _S_TS)})) x
           WHERE provider_id IS NOT NULL AND payment_date < {_S}),
population AS (SELECT DISTINCT provider_id FROM cycles WHERE cycle_start_date < {_S}),
cur AS (SELECT * FROM cycles WHERE cycle_start_date < {_S}
        QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY cycle_start_date DESC) = 1),
assigned AS (SELECT f.*, c.cycle_number FROM fact_s f JOIN cycles c ON f.provider_id = c.provider_id
             AND f.payment_date >= c.cycle_start_date
             AND f.payment_date < coalesce(least(c.cycle_end_date, c.next_cycle_start_date), c.cycle_end_date)),
orders AS (SELECT provider_id, order_id, min(payment_date) AS order_date FROM fact_s WHERE order_id IS NOT NULL
           GROUP BY ALL)"""


def _totals(src: str, prefix: str) -> str:
    return f"""SELECT provider_id, count(DISTINCT order_id) AS {prefix}_orders_count, count(*) AS {prefix}_payments_count,
      coalesce(sum(total_amount), 0) AS rev, coalesce(sum(profit_amount), 0) AS profit,
      coalesce(sum(copay_amount), 0) AS copay, coalesce(sum(insurance_amount), 0) AS insurance,
      coalesce(sum(total_amount) FILTER (WHERE is_refund), 0) AS refund_amount,
      count(*) FILTER (WHERE is_refund) AS refund_count FROM {src} GROUP BY provider_id"""


def _share(num: str) -> str:
    return f"CASE WHEN coalesce(t.rev, 0) <> 0 THEN CAST(t.{num} AS DOUBLE) / CAST(t.rev AS DOUBLE) END"


def _per_order_sql(total: str, orders: str) -> str:
    return (f"CASE WHEN coalesce({orders}, 0) > 0 THEN CAST(round(CAST({total} AS DECIMAL(38,9)) / {orders}, 9) "
            f"AS DECIMAL(38,9)) END")


_M = "CAST(coalesce({}, 0) AS DECIMAL(38,9))"

FEATURES_PROFILE_SQL = _FEATURE_CTES + f"""
SELECT p.provider_id, m.npi, m.state, m.city, o.onboard AS provider_onboard_date,
  CAST({_S} - o.onboard AS BIGINT) AS provider_tenure_days
FROM population p
LEFT JOIN (SELECT * FROM conformed WHERE provider_id IS NOT NULL) m USING (provider_id)
LEFT JOIN (SELECT provider_id, min(cycle_start_date) AS onboard FROM cycles WHERE cycle_start_date < {_S}
           GROUP BY ALL) o USING (provider_id)"""

FEATURES_PROGRAM_MIX_SQL = _FEATURE_CTES + f"""
SELECT provider_id, count(*) AS total_cycles_for_provider, count(DISTINCT program_id) AS distinct_programs_count,
  count(DISTINCT program_id) = 1 AS is_single_program_provider
FROM cycles WHERE cycle_start_date < {_S} GROUP BY provider_id"""

FEATURES_LIFETIME_SQL = _FEATURE_CTES + f""",
t AS ({_totals('fact_s', 'lifetime')})
SELECT p.provider_id, coalesce(t.lifetime_orders_count, 0) AS lifetime_orders_count,
  coalesce(t.lifetime_payments_count, 0) AS lifetime_payments_count,
  {_M.format('t.rev')} AS lifetime_revenue_total, {_M.format('t.profit')} AS lifetime_profit_total,
  {_M.format('t.refund_amount')} AS lifetime_refund_amount, coalesce(t.refund_count, 0) AS lifetime_refund_count,
  {_share('profit')} AS lifetime_profit_margin_pct,
  {_per_order_sql('t.rev', 't.lifetime_orders_count')} AS lifetime_avg_order_value,
  {_share('copay')} AS lifetime_copay_share_pct, {_share('insurance')} AS lifetime_insurance_share_pct
FROM population p LEFT JOIN t USING (provider_id)"""

FEATURES_CYCLE_PAYMENTS_SQL = _FEATURE_CTES + f""",
in_cur AS (SELECT a.* FROM assigned a JOIN cur c ON a.provider_id = c.provider_id AND a.cycle_number = c.cycle_number),
t AS ({_totals('in_cur', 'cycle')})
SELECT p.provider_id, coalesce(t.cycle_orders_count, 0) AS cycle_orders_count,
  coalesce(t.cycle_payments_count, 0) AS cycle_payments_count,
  {_M.format('t.rev')} AS cycle_revenue_total, {_M.format('t.profit')} AS cycle_profit_total,
  {_share('profit')} AS cycle_profit_margin_pct,
  {_M.format('t.copay')} AS cycle_copay_total, {_M.format('t.insurance')} AS cycle_insurance_total,
  {_share('copay')} AS cycle_copay_share_pct, {_share('insurance')} AS cycle_insurance_share_pct,
  {_M.format('t.refund_amount')} AS cycle_refund_amount, coalesce(t.refund_count, 0) AS cycle_refund_count,
  {_per_order_sql('t.rev', 't.cycle_orders_count')} AS cycle_avg_order_value,
  {_per_order_sql('t.profit', 't.cycle_orders_count')} AS cycle_avg_profit_per_order
FROM population p LEFT JOIN t USING (provider_id)"""


def _win(col: str, days: int) -> str:
    return f"({col} >= {_S} - {days} AND {col} < {_S})"


FEATURES_RECENT_WINDOWS_SQL = _FEATURE_CTES + f""",
t AS (SELECT provider_id,
  {', '.join(f"count(*) FILTER (WHERE {_win('payment_date', n)}) AS payments_{n}d_count" for n in (30, 60, 90))},
  {', '.join(f"sum(total_amount) FILTER (WHERE {_win('payment_date', n)}) AS revenue_{n}d_total" for n in (30, 60, 90))},
  {', '.join(f"sum(profit_amount) FILTER (WHERE {_win('payment_date', n)}) AS profit_{n}d_total" for n in (30, 60, 90))},
  count(*) FILTER (WHERE {_win('payment_date', 90)} AND is_refund) AS refunds_90d_count,
  sum(total_amount) FILTER (WHERE {_win('payment_date', 90)} AND is_refund) AS refunds_90d_amount
  FROM fact_s GROUP BY provider_id)
SELECT p.provider_id,
  {', '.join(f"coalesce(t.payments_{n}d_count, 0) AS payments_{n}d_count" for n in (30, 60, 90))},
  {', '.join(_M.format(f"t.revenue_{n}d_total") + f" AS revenue_{n}d_total" for n in (30, 60, 90))},
  {', '.join(_M.format(f"t.profit_{n}d_total") + f" AS profit_{n}d_total" for n in (30, 60, 90))},
  coalesce(t.refunds_90d_count, 0) AS refunds_90d_count, {_M.format('t.refunds_90d_amount')} AS refunds_90d_amount
FROM population p LEFT JOIN t USING (provider_id)"""

FEATURES_ORDER_CADENCE_SQL = _FEATURE_CTES + f""",
gaps AS (SELECT provider_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY provider_id ORDER BY order_date) AS gap FROM orders),
t AS (SELECT provider_id, max(order_date) AS last_order_date,
        CAST(round(avg(gap)) AS BIGINT) AS avg_life,
        CAST(round(avg(gap) FILTER (WHERE {_win('order_date', 180)})) AS BIGINT) AS avg_180,
        stddev_samp(gap) FILTER (WHERE {_win('order_date', 180)}) AS sd_180,
        coalesce(bool_or(gap >= 60 AND {_win('order_date', 365)}), false) AS long_gap
      FROM gaps GROUP BY provider_id)
SELECT p.provider_id, CAST({_S} - t.last_order_date AS BIGINT) AS days_since_last_order, t.last_order_date,
  t.avg_life AS avg_days_between_orders_lifetime, t.avg_180 AS avg_days_between_orders_180d,
  t.sd_180 AS stddev_days_between_orders_180d, coalesce(t.long_gap, false) AS has_gap_over_60d_without_orders
FROM population p LEFT JOIN t USING (provider_id)"""

_M3 = f"CAST({_S} - INTERVAL 3 MONTH AS DATE)"
_M6 = f"CAST({_S} - INTERVAL 6 MONTH AS DATE)"

FEATURES_TREND_SQL = _FEATURE_CTES + f""",
r AS (SELECT provider_id,
        coalesce(sum(total_amount) FILTER (WHERE payment_date >= {_M3} AND payment_date < {_S}), 0) AS rl,
        coalesce(sum(total_amount) FILTER (WHERE payment_date >= {_M6} AND payment_date < {_M3}), 0) AS rp
      FROM fact_s GROUP BY provider_id),
o AS (SELECT provider_id,
        count(*) FILTER (WHERE order_date >= {_M3} AND order_date < {_S}) AS ol,
        count(*) FILTER (WHERE order_date >= {_M6} AND order_date < {_M3}) AS op
      FROM orders GROUP BY provider_id)
SELECT p.provider_id,
  CASE WHEN coalesce(r.rp, 0) <> 0 THEN (CAST(r.rl AS DOUBLE) - CAST(r.rp AS DOUBLE)) / CAST(r.rp AS DOUBLE) END
    AS revenue_trend_3m_vs_prev3m,
  CASE WHEN coalesce(o.op, 0) <> 0 THEN (CAST(o.ol AS DOUBLE) - CAST(o.op AS DOUBLE)) / CAST(o.op AS DOUBLE) END
    AS orders_trend_3m_vs_prev3m
FROM population p LEFT JOIN r USING (provider_id) LEFT JOIN o USING (provider_id)"""

FEATURES_PREVIOUS_CYCLE_SQL = _FEATURE_CTES + f""",
prior AS (SELECT c.provider_id, count(*) FILTER (WHERE c.cycle_number < k.cycle_number
                                                 AND c.outcome IN ('CHURNED', 'CANCELLED')) AS n
          FROM cycles c JOIN cur k USING (provider_id) WHERE c.cycle_start_date < {_S} GROUP BY ALL),
prev AS (SELECT c.* FROM cycles c JOIN cur k ON c.provider_id = k.provider_id AND c.cycle_number = k.cycle_number - 1),
prev_profit AS (SELECT a.provider_id, sum(a.profit_amount) AS profit FROM assigned a
                JOIN prev v ON a.provider_id = v.provider_id AND a.cycle_number = v.cycle_number GROUP BY ALL)
SELECT k.provider_id, coalesce(pr.n, 0) AS prior_churn_events_count, coalesce(pr.n, 0) > 0 AS has_prior_churn,
  k.cycle_number > 1 AS has_previous_cycle, v.cycle_length_months AS previous_cycle_length_months,
  CASE WHEN v.provider_id IS NOT NULL THEN {_M.format('pp.profit')} END AS previous_cycle_profit_total,
  v.outcome IN ('CHURNED', 'CANCELLED') AS previous_cycle_churned
FROM cur k LEFT JOIN prior pr USING (provider_id) LEFT JOIN prev v USING (provider_id)
LEFT JOIN prev_profit pp ON pp.provider_id = k.provider_id"""

FEATURES_CURRENT_CYCLE_SQL = _FEATURE_CTES + f""",
status AS (SELECT provider_id, current_subscription_status FROM rows
           QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY {_latest_order(
               ("npi", *[c for c in STAGED_CRM_COLUMNS if c != "npi"], "provider_id"), ["provider_id"],
               ["updated_at", "created_at"])}) = 1),
last_freezes AS (SELECT r.provider_id, max(r.frozen_from_date) AS last_freeze FROM rows r
           JOIN cur k ON r.provider_id = k.provider_id AND r.current_cycle_start_date = k.cycle_start_date
           WHERE r.frozen_from_date < {_S} GROUP BY ALL)
SELECT k.provider_id, k.program_id, k.cycle_length_months, k.cycle_start_date, k.cycle_end_date,
  date_trunc('month', k.cycle_start_date)::DATE AS cycle_start_month,
  date_trunc('month', k.cycle_end_date)::DATE AS cycle_end_month, k.grace_period_days,
  CAST(k.cycle_end_date - k.cycle_start_date AS BIGINT) AS days_in_cycle, k.cycle_number AS cycle_number_for_provider,
  CAST({_S} - k.cycle_start_date AS BIGINT) AS days_since_cycle_start,
  CAST(k.cycle_end_date - {_S} AS BIGINT) AS days_to_cycle_end,
  coalesce(k.cycle_end_date <= {_S} AND {_S} <= k.cycle_end_date + CAST(k.grace_period_days AS INTEGER), false)
    AS is_in_grace_period,
  s.current_subscription_status, CAST({_S} - f.last_freeze AS BIGINT) AS days_since_freeze
FROM cur k LEFT JOIN status s USING (provider_id) LEFT JOIN last_freezes f USING (provider_id)"""

FEATURES_CRM_ENGAGEMENT_SQL = _FEATURE_CTES + f""",
acts AS (SELECT a.*, CAST(a.activity_at AS DATE) AS day, upper(trim(kind, ' ')) AS k, upper(trim(outcome, ' ')) AS o,
           upper(trim(topic, ' ')) AS tp
         FROM (SELECT * FROM crm_activities QUALIFY row_number() OVER (PARTITION BY activity_id) = 1) a
         JOIN population USING (provider_id) WHERE a.activity_at < {_S_TS}),
t AS (SELECT provider_id, max(day) AS last_day,
        count(*) FILTER (WHERE {_win('day', 30)}) AS i30, count(*) FILTER (WHERE {_win('day', 90)}) AS i90,
        count(*) FILTER (WHERE {_win('day', 180)}) AS i180,
        count(*) FILTER (WHERE {_win('day', 90)} AND k = 'MEETING') AS m90,
        count(*) FILTER (WHERE {_win('day', 90)} AND k = 'EMAIL') AS e90,
        count(*) FILTER (WHERE {_win('day', 90)} AND k = 'CALL') AS c90,
        count(*) FILTER (WHERE k = 'TASK' AND (closed_at IS NULL OR closed_at >= {_S_TS})) AS open_tasks,
        count(*) FILTER (WHERE k = 'TASK' AND (closed_at IS NULL OR closed_at >= {_S_TS}) AND due_date < {_S})
          AS overdue,
        coalesce(bool_or({_win('day', 90)} AND k = 'MEETING' AND o = 'SUCCESSFUL'), false) AS good_meeting,
        coalesce(bool_or({_win('day', 90)} AND tp = 'RENEWAL' AND o = 'FAILED'), false) AS failed_renewal
      FROM acts GROUP BY provider_id)
SELECT p.provider_id, t.last_day AS crm_last_contact_date,
  CAST({_S} - t.last_day AS BIGINT) AS days_since_last_crm_contact,
  coalesce(t.i30, 0) AS crm_interactions_30d_count, coalesce(t.i90, 0) AS crm_interactions_90d_count,
  coalesce(t.i180, 0) AS crm_interactions_180d_count, coalesce(t.m90, 0) AS crm_meetings_90d_count,
  coalesce(t.e90, 0) AS crm_emails_90d_count, coalesce(t.c90, 0) AS crm_calls_logged_90d_count,
  coalesce(t.open_tasks, 0) AS crm_open_tasks_count, coalesce(t.overdue, 0) AS crm_overdue_tasks_count,
  coalesce(t.good_meeting, false) AS has_recent_successful_meeting,
  coalesce(t.failed_renewal, false) AS has_recent_failed_renewal_conversation
FROM population p LEFT JOIN t USING (provider_id)"""

FEATURES_CALL_CENTER_SQL = _FEATURE_CTES + f""",
calls AS (SELECT c.*, CAST(c.call_at AS DATE) AS day, upper(trim(direction, ' ')) AS dir FROM call_logs c
          JOIN population USING (provider_id) WHERE c.call_at < {_S_TS}),
t AS (SELECT provider_id, max(day) AS last_day,
        count(*) FILTER (WHERE {_win('day', 30)} AND dir = 'INBOUND') AS in30,
        count(*) FILTER (WHERE {_win('day', 90)} AND dir = 'INBOUND') AS in90,
        count(*) FILTER (WHERE {_win('day', 30)} AND dir = 'OUTBOUND') AS out30,
        count(*) FILTER (WHERE {_win('day', 90)} AND dir = 'OUTBOUND') AS out90,
        avg(duration_sec) FILTER (WHERE {_win('day', 90)}) AS avg90,
        sum(duration_sec) FILTER (WHERE {_win('day', 90)}) AS sum90,
        count(*) FILTER (WHERE {_win('day', 90)} AND is_issue) AS issue90,
        count(*) FILTER (WHERE {_win('day', 90)} AND used_retention_script) AS ret90,
        count(*) FILTER (WHERE {_win('day', 90)} AND led_to_renewal) AS ren90
      FROM calls GROUP BY provider_id)
SELECT p.provider_id, t.last_day AS cc_last_call_date, CAST({_S} - t.last_day AS BIGINT) AS days_since_last_call,
  coalesce(t.in30, 0) AS cc_calls_inbound_30d_count, coalesce(t.in90, 0) AS cc_calls_inbound_90d_count,
  coalesce(t.out30, 0) AS cc_calls_outbound_30d_count, coalesce(t.out90, 0) AS cc_calls_outbound_90d_count,
  t.avg90 AS cc_avg_call_duration_90d_sec, CAST(coalesce(t.sum90, 0) AS BIGINT) AS cc_total_call_duration_90d_sec,
  coalesce(t.issue90, 0) AS cc_calls_with_issue_tag_90d_count,
  coalesce(t.ret90, 0) AS cc_calls_retention_script_90d_count,
  coalesce(t.ren90, 0) AS cc_calls_successful_renewal_90d_count
FROM population p LEFT JOIN t USING (provider_id)"""

DUCKDB_SQL.update({
    "features_profile": FEATURES_PROFILE_SQL,
    "features_program_mix": FEATURES_PROGRAM_MIX_SQL,
    "features_lifetime": FEATURES_LIFETIME_SQL,
    "features_cycle_payments": FEATURES_CYCLE_PAYMENTS_SQL,
    "features_recent_windows": FEATURES_RECENT_WINDOWS_SQL,
    "features_order_cadence": FEATURES_ORDER_CADENCE_SQL,
    "features_trend": FEATURES_TREND_SQL,
    "features_previous_cycle": FEATURES_PREVIOUS_CYCLE_SQL,
    "features_current_cycle": FEATURES_CURRENT_CYCLE_SQL,
    "features_crm_engagement": FEATURES_CRM_ENGAGEMENT_SQL,
    "features_call_center": FEATURES_CALL_CENTER_SQL,
})


# Dashboard tiles without filters, the risk snapshot, period timeframes and the current fact.

_RATE = """CASE WHEN count(DISTINCT provider_id) > 0
       THEN CAST(count(*) FILTER (WHERE churn_label = 'CHURNED') AS DOUBLE) / count(DISTINCT provider_id) END"""

CHURN_RATE_OVER_TIME_SQL = _HISTORY_CTES + f"""
SELECT period_month, {_RATE} AS overall_churn_rate FROM risk_banded GROUP BY period_month"""

CHURN_RATE_BY_CYCLE_SQL = _HISTORY_CTES + f""",
cells AS (SELECT period_month, cycle_length_months, {_RATE} AS rate FROM risk_banded GROUP BY ALL)
SELECT period_month,
  max(rate) FILTER (WHERE cycle_length_months = 3) AS churn_rate_3m,
  max(rate) FILTER (WHERE cycle_length_months = 6) AS churn_rate_6m,
  max(rate) FILTER (WHERE cycle_length_months = 9) AS churn_rate_9m
FROM cells GROUP BY period_month"""

LOST_PROFIT_OVER_TIME_SQL = _HISTORY_CTES + """
SELECT period_month, coalesce(sum(lost_profit_expected), 0.0) AS total_lost_profit FROM risk_banded
GROUP BY period_month"""

RISK_KPIS_SQL = _HISTORY_CTES + """
SELECT count(*) FILTER (WHERE is_in_grace_period) AS kpi_grace_period,
  count(*) FILTER (WHERE subscription_event_type = 'EXPIRING_THIS_MONTH') AS kpi_expiring_this_month
FROM risk_banded"""

HIGH_RISK_LOST_PROFIT_BY_CYCLE_SQL = _HISTORY_CTES + """
SELECT cycle_length_months,
  coalesce(sum(lost_profit_expected) FILTER (WHERE churn_probability_band = '>60%'), 0.0) AS high_risk_lost_profit
FROM risk_banded GROUP BY cycle_length_months"""

CHURNED_AND_AT_RISK_TABLE_SQL = _HISTORY_CTES + """
SELECT DISTINCT provider_id, provider_name, state, program_name, cycle_length_months, subscription_status,
  churn_label, churn_probability, lost_profit_expected
FROM risk_banded WHERE churn_label IN ('CHURNED', 'AT_RISK')"""

PERIOD_TIMEFRAMES_SQL = _HISTORY_CTES + """
SELECT DISTINCT period_month, period_month AS period_date, strftime(period_month, '%Y-%m') AS period_month_text,
  strftime(period_month, '%B') AS period_month_name, CAST(year(period_month) AS INTEGER) AS period_year
FROM history"""

PROVIDER_RISK_SNAPSHOT_SQL = _HISTORY_CTES + f""",
latest_rows AS (SELECT * FROM risk_banded WHERE period_month < DATE '2026-01-01'
           QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY period_month DESC) = 1),
fact_revenue AS (SELECT provider_id, sum(total_amount) AS rev
         FROM ({_FACT_SELECT} FROM ({_LATEST_VERSION.replace("CUTOFF_BOUND", "TIMESTAMP '2026-01-01 00:00:00'")})) f
         WHERE provider_id IS NOT NULL AND payment_date < DATE '2026-01-01' GROUP BY ALL)
SELECT l.provider_id, l.period_month, l.subscription_status, l.churn_label, l.churn_probability,
  l.churn_probability_band, l.is_in_grace_period, l.lost_profit_expected,
  CAST(coalesce(a.rev, 0) AS DECIMAL(38,9)) AS revenue_to_date
FROM latest_rows l LEFT JOIN fact_revenue a USING (provider_id)"""

DUCKDB_SQL.update({
    "churn_rate_over_time": CHURN_RATE_OVER_TIME_SQL,
    "churn_rate_by_cycle": CHURN_RATE_BY_CYCLE_SQL,
    "lost_profit_over_time": LOST_PROFIT_OVER_TIME_SQL,
    "risk_kpis": RISK_KPIS_SQL,
    "high_risk_lost_profit_by_cycle": HIGH_RISK_LOST_PROFIT_BY_CYCLE_SQL,
    "churned_and_at_risk_table": CHURNED_AND_AT_RISK_TABLE_SQL,
    "period_timeframes": PERIOD_TIMEFRAMES_SQL,
    "provider_risk_snapshot": PROVIDER_RISK_SNAPSHOT_SQL,
    "payment_fact_from_vault": CURRENT_PAYMENT_FACT_SQL,
})
