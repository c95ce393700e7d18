-- The latest UTC day with a bar.
SELECT make_timestamp(epoch_us(max(bar_time)))::DATE FROM price_bars
