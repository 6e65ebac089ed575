SELECT week_start, bd_name, sum(COLUMNS('_count$'))::BIGINT FROM bd_category_stored GROUP BY ALL
