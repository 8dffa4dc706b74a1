-- with: downloads, facts
SELECT store, order_id, gross_total::DOUBLE AS gross_total, current_total::DOUBLE AS current_total,
    subtotal_price::DOUBLE AS subtotal_price, current_subtotal_price::DOUBLE AS current_subtotal_price,
    total_discounts::DOUBLE AS total_discounts, current_total_discounts::DOUBLE AS current_total_discounts,
    total_tax::DOUBLE AS total_tax, current_total_tax::DOUBLE AS current_total_tax
FROM facts
