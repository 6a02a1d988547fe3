"""Feed operators: tick index, admission, timeline, records, enrichment."""
