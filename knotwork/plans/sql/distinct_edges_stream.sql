SELECT DISTINCT src, dst, rel_type, link, start_date, end_date, source_id, loaded_at FROM graph_edges
