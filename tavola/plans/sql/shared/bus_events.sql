messages AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "value"
    FROM bus_messages
    WHERE topic IN ('order.events', 'bill.events')
),
texts AS (
    SELECT *,
        CASE WHEN "value" IS NULL OR octet_length("value") = 0 THEN 'empty'
             WHEN try(decode("value")) IS NULL THEN 'bad_utf8' ELSE 'ok' END AS encoding,
        try(decode("value")) AS s
    FROM messages
),
parsed AS (
    SELECT *, CASE WHEN encoding = 'ok' AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS v
    FROM texts
),
fields AS (
    SELECT topic, "partition", "offset", "value", encoding, v,
        CASE WHEN json_type(v, '$.event_type') = 'VARCHAR' THEN json_extract_string(v, '$.event_type') END AS event_type,
        CASE WHEN json_type(v, '$.event_id') = 'VARCHAR' THEN json_extract_string(v, '$.event_id') END AS event_id,
        CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.timestamp'), '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})') THEN try_cast(regexp_replace(json_extract_string(v, '$.timestamp'), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS event_ts,
        CASE WHEN json_type(v, '$.data.order_id') = 'VARCHAR' THEN json_extract_string(v, '$.data.order_id') END AS order_id,
        CASE WHEN json_type(v, '$.data.user_id') = 'VARCHAR' THEN json_extract_string(v, '$.data.user_id') END AS user_id,
        CASE WHEN json_type(v, '$.data.restaurant_id') = 'VARCHAR' THEN json_extract_string(v, '$.data.restaurant_id') END AS restaurant_id,
        CASE WHEN json_type(v, '$.data.bill_id') = 'VARCHAR' THEN json_extract_string(v, '$.data.bill_id') END AS bill_id,
        CASE WHEN json_type(v, '$.data.total_amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(v, '$.data.total_amount') AS DECIMAL(10,2)) END AS total_amount,
        CASE WHEN json_type(v, '$.data.subtotal') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(v, '$.data.subtotal') AS DECIMAL(10,2)) END AS subtotal,
        CASE WHEN json_type(v, '$.data.tax_amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(v, '$.data.tax_amount') AS DECIMAL(10,2)) END AS tax_amount,
        CASE WHEN json_type(v, '$.data.discount_amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(v, '$.data.discount_amount') AS DECIMAL(10,2)) END AS discount_amount,
        CASE WHEN json_type(v, '$.data.delivery_address') = 'VARCHAR' THEN json_extract_string(v, '$.data.delivery_address') END AS delivery_address,
        CASE WHEN json_type(v, '$.data.special_instructions') = 'VARCHAR' THEN json_extract_string(v, '$.data.special_instructions') END AS special_instructions,
        CASE WHEN json_type(v, '$.data.placed_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.data.placed_at'), '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})') THEN try_cast(regexp_replace(json_extract_string(v, '$.data.placed_at'), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS placed_at,
        CASE WHEN json_type(v, '$.data.old_status') = 'VARCHAR' THEN json_extract_string(v, '$.data.old_status') END AS old_status,
        CASE WHEN json_type(v, '$.data.new_status') = 'VARCHAR' THEN json_extract_string(v, '$.data.new_status') END AS new_status,
        CASE WHEN json_type(v, '$.data.updated_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.data.updated_at'), '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})') THEN try_cast(regexp_replace(json_extract_string(v, '$.data.updated_at'), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS updated_at,
        CASE WHEN json_type(v, '$.data.payment_method') = 'VARCHAR' THEN json_extract_string(v, '$.data.payment_method') END AS payment_method,
        CASE WHEN json_type(v, '$.data.paid_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.data.paid_at'), '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})') THEN try_cast(regexp_replace(json_extract_string(v, '$.data.paid_at'), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS paid_at,
        CASE WHEN json_type(v, '$.data.items') = 'ARRAY' THEN list_transform(json_extract(v, '$.data.items[*]'), lambda x: struct_pack(food_id := json_extract_string(x, '$.food_id'), food_name := json_extract_string(x, '$.food_name'), food_description := CASE WHEN json_type(x, '$.food_description') = 'VARCHAR' THEN json_extract_string(x, '$.food_description') END, quantity := try_cast(json_extract_string(x, '$.quantity') AS BIGINT), unit_price := CASE WHEN json_type(x, '$.unit_price') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(x, '$.unit_price') AS DECIMAL(10,2)) END, subtotal := CASE WHEN json_type(x, '$.subtotal') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(x, '$.subtotal') AS DECIMAL(10,2)) END)) END AS items,
        coalesce(json_type(v, '$.event_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.event_id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AND (CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.timestamp'), '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})') THEN try_cast(regexp_replace(json_extract_string(v, '$.timestamp'), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END) IS NOT NULL AS envelope_ok,
        coalesce(json_type(v, '$.data.order_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.data.order_id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AS order_ok, coalesce(json_type(v, '$.data.user_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.data.user_id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AS user_ok,
        coalesce(json_type(v, '$.data.restaurant_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.data.restaurant_id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AS restaurant_ok, coalesce(json_type(v, '$.data.bill_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.data.bill_id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AS bill_ok,
        coalesce(json_type(v, '$.data.old_status') = 'VARCHAR', false) AND coalesce(json_type(v, '$.data.new_status') = 'VARCHAR', false) AS statuses_ok,
        coalesce(json_type(v, '$.data.delivery_address') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(v, '$.data.special_instructions') IN ('VARCHAR', 'NULL'), true) AS notes_ok,
        coalesce(json_type(v, '$.data.payment_method') = 'VARCHAR', false) AS method_text,
        coalesce(json_type(v, '$.data.items') = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(json_extract(v, '$.data.items[*]'), lambda x: coalesce(json_type(x, '$.food_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$.food_id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AND coalesce(json_type(x, '$.food_name') = 'VARCHAR', false) AND coalesce(json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT'), false) AND (CASE WHEN json_type(x, '$.unit_price') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(x, '$.unit_price') AS DECIMAL(10,2)) END) IS NOT NULL AND (CASE WHEN json_type(x, '$.subtotal') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(x, '$.subtotal') AS DECIMAL(10,2)) END) IS NOT NULL AND coalesce(json_type(x, '$.food_description') IN ('VARCHAR', 'NULL'), true))), true), false) AS items_ok
    FROM parsed
),
classified AS (
    SELECT *,
        CASE
            WHEN encoding = 'empty' THEN 'empty_payload'
            WHEN encoding = 'bad_utf8' THEN 'invalid_utf8'
            WHEN v IS NULL THEN 'invalid_json'
            WHEN event_type IS NULL THEN 'missing_event_type'
            WHEN event_type NOT IN ('order.placed', 'order.status_updated', 'bill.generated', 'bill.paid') THEN 'ignored'
            WHEN NOT envelope_ok THEN 'invalid_payload'
            WHEN event_type = 'order.placed' AND order_ok AND user_ok AND restaurant_ok AND total_amount IS NOT NULL
                 AND items_ok AND notes_ok AND placed_at IS NOT NULL THEN 'valid'
            WHEN event_type = 'order.status_updated' AND order_ok AND restaurant_ok AND statuses_ok
                 AND updated_at IS NOT NULL THEN 'valid'
            WHEN event_type = 'bill.generated' AND bill_ok AND order_ok AND restaurant_ok AND user_ok
                 AND subtotal IS NOT NULL AND tax_amount IS NOT NULL AND discount_amount IS NOT NULL
                 AND total_amount IS NOT NULL THEN 'valid'
            WHEN event_type = 'bill.paid' AND bill_ok AND order_ok AND restaurant_ok AND user_ok
                 AND total_amount IS NOT NULL AND method_text AND payment_method IN ('cash', 'card', 'upi')
                 AND paid_at IS NOT NULL THEN 'valid'
            ELSE 'invalid_payload'
        END AS outcome
    FROM fields
),
events AS (
    SELECT * FROM classified WHERE outcome = 'valid'
)
