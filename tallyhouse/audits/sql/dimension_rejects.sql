WITH staged AS (SELECT * FROM user_order_log),
${unknown_members}
SELECT dimension, member_id, name_variants, longest_name, has_conflict, too_long, line_count
FROM unknown_members
WHERE has_conflict OR too_long
