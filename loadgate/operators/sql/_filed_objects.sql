SELECT *, rtrim(regexp_replace(object_key, '[^/]*\z', ''), '/') || '/' AS folder
FROM store_objects
