-- Route-minute totals of kept fixes over the feature table merged with all usable messages.
WITH merged AS ({feature_table_upsert})
{route_minute_totals_over_merged}
