SELECT DISTINCT * FROM advert_changes
UNION ALL BY NAME
SELECT *, 0 AS is_deleted FROM advertisement
