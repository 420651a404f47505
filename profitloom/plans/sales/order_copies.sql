-- Every copy of an order that has an id, with its day, shop and revenue parts.
SELECT f.*, id AS order_id, source_name AS channel,
    coalesce(t.day, try_cast(regexp_extract(created_on, '^\d{4}-\d\d-\d\d') AS DATE)) AS date,
    [regexp_replace(tag, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR tag IN string_split(tags, ',')] AS tag_list,
    coalesce(
        [tag FOR tag IN tag_list IF regexp_matches(tag, '(?is)^(shopee|tiktok|lazada)_.')][1][8:],
        [tag FOR tag IN tag_list
            IF regexp_matches(tag, '(?is)^page_.') AND NOT regexp_matches(tag, '(?i)^page_id_')][1][6:],
        '') AS tag_rest,
    regexp_replace(tag_rest, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS shop_page,
    coalesce(try_cast(total_line_items_price AS DECIMAL(19, 4)), 0) AS item_revenue,
    coalesce(try_cast(total_discounts AS DECIMAL(19, 4)), 0) AS discount,
    [coalesce(list_sum([
        CASE WHEN l.subtotal IS NOT NULL THEN coalesce(try_cast(l.subtotal AS DECIMAL(19, 4)), 0)
            ELSE coalesce(try_cast(l.line_item.price AS DECIMAL(19, 4)), 0)
                * coalesce(try_cast(l.quantity AS DECIMAL(19, 4)), 0) END
        FOR l IN r.refund_line_items]), 0) FOR r IN refunds] AS refund_amounts,
    coalesce(list_sum(refund_amounts), 0) AS refund_value,
    coalesce(list_sum([try_cast(s.price AS DECIMAL(19, 4)) FOR s IN shipping_lines]), 0)
        AS shipping_fee,
    item_revenue - discount AS before_refund,
    before_refund - refund_value AS net_revenue
FROM order_feed f LEFT JOIN {{readable_times}} t ON t.text = f.created_on
WHERE id IS NOT NULL
