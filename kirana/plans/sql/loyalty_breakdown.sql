SELECT loyalty_segment, source_system, revenue, customers FROM segments
ORDER BY loyalty_segment NULLS LAST, source_system
