SELECT y.id, p.suite_variant, y.name, y.capacity, y.price, p.beds_count, p.rooms_count
FROM suite_type y JOIN suite_type_spec p ON y.id = p.suite_type_id
