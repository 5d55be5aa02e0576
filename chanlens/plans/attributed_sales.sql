-- Kept July 2023 sale rows with their channel label.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels}
SELECT vertical, order_id, sold_at, day, tag, code, discount, units, label FROM attributed
