"""DuckDB reference SQL for the built-in queries, used by tests to verify their results independently.

Each query's SQL lives in ``sql/<query name>.sql`` next to its module. It can reference the shared CTEs below by name
and the expression macros as ``${expression:argument}``. DuckDB is only needed to run the SQL, not by the library.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from cartlake.sources.shop import SAMPLE_KEY


def _hmac_sql(secret: str) -> str:
    inner_pad, outer_pad = (
        bytes(byte ^ pad for byte in secret.encode().ljust(64, b"\0")).hex()
        for pad in (0x36, 0x5C)
    )
    return f"sha256(unhex('{outer_pad}') || unhex(sha256(unhex('{inner_pad}') || encode(@))))"


# SQL expression macros. @ is the placeholder for the macro's argument.
EXPRESSIONS = {
    "trim": r"regexp_replace(@, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')",
    "label": "upper(replace(${trim:@}, 'ß', 'SS'))",
    "digest": _hmac_sql(SAMPLE_KEY),
    "rotated_digest": _hmac_sql(f"{SAMPLE_KEY}-2"),
    "time_text": "replace(strftime(@, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')",
    "is_finite_number": r"regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')",
    "number": """
        CASE WHEN ${is_finite_number:@} OR regexp_full_match(@, '[+-]?(?i:inf|infinity)')
             THEN TRY_CAST(ltrim(@, '+') AS DOUBLE) + 0 END""",
    "integer": r"""
        CASE WHEN ${is_finite_number:@} THEN list_transform(
            [{'digits': ltrim(replace(regexp_extract(@, '[\d.]+'), '.', ''), '0'),
              'shift': coalesce(TRY_CAST(regexp_extract(@, '[eE](.+)', 1) AS DOUBLE), 0)
                       - length(regexp_extract(@, '\.(\d*)', 1))}],
            lambda n: CASE
                WHEN n.digits = '' THEN 0
                WHEN length(n.digits) + n.shift BETWEEN length(rtrim(n.digits, '0')) AND 19 THEN TRY_CAST(
                    regexp_extract(@, '^-') || rpad(n.digits, (length(n.digits) + n.shift)::INT, '0') AS BIGINT)
            END)[1] END""",
    "offset": r"""
        CASE WHEN regexp_matches(@, ':.*[+-]((0\d|1[0-7]):?[0-5]\d|18:?00)$')
             THEN to_minutes((regexp_extract(@, '([+-])\d\d:?\d\d$', 1) || '1')::INT
                  * (60 * regexp_extract(@, '(\d\d):?\d\d$', 1)::INT + right(@, 2)::INT))
             WHEN NOT regexp_matches(@, ':.*[+-]') THEN to_minutes(0) END""",
    "time": r"""
        CASE WHEN regexp_full_match(@, '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?'
                                       || '(Z|[+-]\d\d:?\d\d)?)?')
               OR regexp_full_match(@, '(\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}|[A-Za-z]+ \d\d?, \d{4}|\d{8})'
                                       || '( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
             THEN list_filter(
                      [try_strptime(regexp_replace(@, '[ T]\d\d?:.*', ''),
                          ['%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y', '%b %d, %Y', '%B %d, %Y', '%Y%m%d']),
                       try_strptime(regexp_extract(@, '^\d{4}/\d+/\d+'), '%Y/%m/%d')],
                      lambda day: year(day) > 0)[1]
                  + to_microseconds(coalesce(
                      epoch_us(TRY_CAST(regexp_extract(@, '[ T](\d\d?:\d\d(:\d\d(\.\d{1,6})?)?)', 1) AS TIME)), 0))
                  - ${offset:@} END""",
    # Validate a relation of raw cart rows. Returns every row with parsed values, originals in raw and any rejection reason.
    "checked": """(
        SELECT *,
               CASE WHEN unreadable <> [] THEN 'schema_dtype_mismatch'
                    WHEN missing <> [] THEN 'missing_required_identifier'
                    WHEN negative <> [] THEN 'negative_numeric_value' END AS reason
        FROM (
            SELECT *,
                   list_filter([if(raw.order_id IS NOT NULL AND order_id IS NULL, 'order_id', NULL),
                                if(raw.item_price IS NOT NULL AND item_price IS NULL, 'item_price', NULL),
                                if(raw.cart_action_count IS NOT NULL AND cart_action_count IS NULL,
                                   'cart_action_count', NULL),
                                if(raw.order_date IS NOT NULL AND order_date IS NULL, 'order_date', NULL)],
                               lambda name: name IS NOT NULL) AS unreadable,
                   list_filter([if(raw.order_id IS NULL, 'order_id', NULL),
                                if(coalesce(session_id, '') = '', 'session_id', NULL),
                                if(raw.order_date IS NULL, 'order_date', NULL)],
                               lambda name: name IS NOT NULL) AS missing,
                   list_filter([if(item_price < 0, 'item_price', NULL),
                                if(cart_action_count < 0, 'cart_action_count', NULL)],
                               lambda name: name IS NOT NULL) AS negative
            FROM (
                SELECT * REPLACE (${integer:order_id} AS order_id, ${number:item_price} AS item_price,
                                  ${integer:cart_action_count} AS cart_action_count, ${time:order_date} AS order_date)
                FROM (
                    SELECT * REPLACE (${trim:order_id} AS order_id, ${trim:session_id} AS session_id,
                                      nullif(${label:product_department}, '') AS product_department,
                                      ${trim:item_price} AS item_price, ${trim:cart_action_count} AS cart_action_count,
                                      ${label:order_status} AS order_status, ${trim:order_date} AS order_date),
                           struct_pack(order_id, session_id, product_department, item_price, cart_action_count,
                                       order_status, order_date) AS raw
                    FROM @ OFFSET 0) OFFSET 0)))""",
    "stage": """
        CASE @ WHEN 'schema_dtype_mismatch' THEN 'validate_schema'
               WHEN 'missing_required_identifier' THEN 'check_missing_identifiers'
               WHEN 'negative_numeric_value' THEN 'check_negative_values' END""",
    "cart_values": """
        @.order_id, @.session_id, @.product_department, @.item_price, @.cart_action_count, @.order_status,
        @.order_date""",
    "masked_values": """
        @.order_id, ${digest:@.session_id} AS session_id, @.product_department, @.item_price, @.cart_action_count,
        @.order_status, ${digest:${time_text:@.order_date}} AS order_date""",
    "fixed": "if(map_contains(fixes, '@'), fixes['@'], @) AS @",
    "event": "${masked_values:@}, @.order_status IS NOT DISTINCT FROM 'ABANDONED' AS is_abandoned",
}

# Shared CTEs in dependency order: each can reference the ones defined before it.
SHARED_TABLES = {
    "checked_events": """
        SELECT *, (row_number() OVER (ORDER BY row_id) - 1) // 5000 + 1 AS batch_id FROM ${checked:cart_events}""",
    "valid_events": "FROM checked_events WHERE reason IS NULL",
    "kept_events": """
        FROM valid_events QUALIFY row_id = min(row_id) OVER (PARTITION BY batch_id, order_status, order_date)""",
    "checked_feed": "FROM ${checked:(SELECT DISTINCT * FROM cart_feed)}",
    "valid_feed": "FROM checked_feed WHERE reason IS NULL",
    "deciding_changes": """
        FROM ${checked:(SELECT DISTINCT * FROM cart_changes)}
        WHERE row_id IS NOT NULL AND change_type IN ('INSERT', 'UPDATE', 'DELETE')
        QUALIFY change_id = max(change_id) OVER (PARTITION BY row_id)""",
    "winning_fixes": """
        SELECT row_id, map_from_entries(list((column_name, new_value))) AS fixes
        FROM (FROM quarantine_fixes
              WHERE column_name IN ('order_id', 'session_id', 'product_department', 'item_price', 'cart_action_count',
                                    'order_status', 'order_date')
              QUALIFY row_number() OVER (
                  PARTITION BY row_id, column_name ORDER BY fixed_at DESC NULLS LAST, fix_id DESC) = 1)
        GROUP BY row_id""",
    "corrected_backlog": """
        SELECT row_id, coalesce(cardinality(fixes), 0)::INT AS fixed_columns, ${fixed:order_id}, ${fixed:session_id},
               ${fixed:product_department}, ${fixed:item_price}, ${fixed:cart_action_count}, ${fixed:order_status},
               ${fixed:order_date}
        FROM (SELECT DISTINCT row_id, ${cart_values:b} FROM quarantine_backlog b)
        LEFT JOIN winning_fixes USING (row_id)""",
    "fixed_backlog": "FROM ${checked:corrected_backlog}",
    "kept_archive": """
        SELECT row_id, order_id, NULL::VARCHAR AS session_id, product_department, item_price,
               clicks::BIGINT AS cart_action_count, order_status, order_date
        FROM (SELECT row_id, order_id, order_date, (row_number() OVER (ORDER BY row_id) - 1) // 5000 AS batch,
                     nullif(${label:product_department}, '') AS product_department,
                     ${label:order_status} AS order_status,
                     nullif(item_price::VARCHAR, 'nan')::DOUBLE + 0 AS item_price,
                     nullif(cart_action_count::VARCHAR, 'nan')::DOUBLE AS clicks
              FROM cart_archive)
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND coalesce(item_price, 0) >= 0
          AND coalesce(clicks = floor(clicks) AND clicks >= 0 AND clicks < 2 ** 63, true)
        QUALIFY row_id = min(row_id) OVER (PARTITION BY batch, order_status, order_date)""",
    "checked_export": r"""
        SELECT *,
               CASE WHEN (raw.order_id IS NOT NULL AND order_id IS NULL)
                      OR (raw.quantity IS NOT NULL AND quantity IS NULL)
                      OR (raw.unit_price IS NOT NULL AND unit_price IS NULL)
                      OR (raw.is_gift IS NOT NULL AND is_gift IS NULL)
                      OR (raw.ship_date IS NOT NULL AND ship_date IS NULL)
                      OR (raw.order_timestamp IS NOT NULL AND order_timestamp IS NULL) THEN 'schema_dtype_mismatch'
                    WHEN order_id IS NULL OR coalesce(product_id, '') = '' OR order_timestamp IS NULL
                      THEN 'missing_required_identifier'
                    WHEN quantity < 0 OR unit_price < 0 THEN 'negative_numeric_value' END AS reason
        FROM (
            SELECT * REPLACE (
                ${integer:order_id} AS order_id, ${integer:quantity} AS quantity,
                nullif(${label:product_department}, '') AS product_department, ${label:order_status} AS order_status,
                CASE WHEN ${is_finite_number:unit_price} THEN TRY_CAST(unit_price AS DECIMAL(12, 2)) END AS unit_price,
                CASE WHEN lower(is_gift) IN ('true', '1') THEN true
                     WHEN lower(is_gift) IN ('false', '0') THEN false END AS is_gift,
                CASE WHEN regexp_full_match(ship_date, '\d{4}-\d\d-\d\d') AND ship_date >= '0001'
                     THEN TRY_CAST(ship_date AS DATE) END AS ship_date,
                CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(Z|[+-]\d\d:?\d\d)')
                     THEN ${time:order_timestamp} END AS order_timestamp)
            FROM (SELECT row_id, ${trim:COLUMNS(* EXCLUDE row_id)} AS '\0', order_export AS raw
                  FROM order_export OFFSET 0) OFFSET 0)""",
    "valid_export": "FROM checked_export WHERE reason IS NULL",
    "standard_requests": """
        SELECT request_id, ${label:request_type} AS kind,
               nullif(nullif(${trim:session_id}, ''), 's-guest') AS session_id
        FROM privacy_requests""",
}

_INNERMOST_CALL = re.compile(r"\$\{(\w+):([^{}]*)\}")


def expand_sql(statement: str) -> str:
    """Build a self-contained query by prepending the shared CTEs the statement depends on and expanding macros."""
    ctes = []
    for name, definition in reversed(SHARED_TABLES.items()):
        if re.search(rf"\b{name}\b", "".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS MATERIALIZED ({definition})")
    sql = (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )
    num_expanded = 1
    while num_expanded:
        sql, num_expanded = _INNERMOST_CALL.subn(
            lambda match: EXPRESSIONS[match[1]].replace("@", match[2]), sql
        )
    return sql


def sql_for(query: Callable) -> str | None:
    """Return the expanded reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_sql(path.read_text(encoding="utf-8")) if path.exists() else None
