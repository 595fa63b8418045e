-- Each item version once, with its photo's size in the place of the photo.
SELECT DISTINCT * EXCLUDE (photo, valid_from), octet_length(photo)::INTEGER AS photo_bytes, valid_from
FROM stock_item_versions
