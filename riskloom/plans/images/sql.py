"""DuckDB SQL equivalents of the image file reports, run on views named after the tables."""

from riskloom.plans.sql_terms import safe_divide, rounded_divide

IMAGE_INVENTORY = f"""
WITH folders AS (
    SELECT split, unnest(['NORMAL', 'PNEUMONIA']) AS class_name
    FROM (SELECT unnest(['train', 'val', 'test']) AS split)
), filed AS (
    SELECT pieces[1] AS split, pieces[2] AS class_name, pieces[3] AS name
    FROM (SELECT string_split(path, '/') AS pieces FROM image_files)
    WHERE len(pieces) = 3 AND name <> ''
), counts AS (
    SELECT split, class_name, count(name) AS all_files,
        count(*) FILTER (name LIKE '%.jpeg' OR name LIKE '%.jpg' OR name LIKE '%.png') AS images
    FROM folders LEFT JOIN filed USING (split, class_name) GROUP BY 1, 2
)
SELECT split, class_name, images, (sum(images) OVER whole)::BIGINT AS split_images,
    {rounded_divide("100 * images", "split_images", 1, half_even=True)} AS class_pct, all_files,
    {safe_divide("sum(all_files) OVER whole", "2 * all_files")} AS class_weight
FROM counts WINDOW whole AS (PARTITION BY split)
"""

IMAGE_FILE_VALIDATION = """
SELECT path,
    CASE WHEN starts_with(digits, 'FFD8FF') THEN 'jpeg'
        WHEN starts_with(digits, '89504E470D0A1A0A') THEN 'png' END AS file_format,
    CASE WHEN NOT (path ILIKE '%.jpeg' OR path ILIKE '%.jpg' OR path ILIKE '%.png') THEN 'bad_type'
        WHEN length > 5242880 THEN 'too_large'
        WHEN file_format = 'jpeg' AND ends_with(digits, 'FFD9') THEN 'ok'
        WHEN file_format = 'png' AND ends_with(digits, '49454E44AE426082') THEN 'ok'
        ELSE 'corrupt' END AS status
FROM (SELECT path, length, hex(content) AS digits FROM image_files)
"""

IMAGE_DUPLICATES = """
SELECT md5(content) AS content_md5, count(*) AS files, min(path) AS kept_path,
    max(length) * (files - 1) AS wasted_bytes,
    count(DISTINCT string_split(path, '/')[1])::INTEGER AS splits,
    count(DISTINCT string_split(path, '/')[2])::INTEGER AS classes
FROM image_files WHERE length > 0 GROUP BY content HAVING files > 1
"""

IMAGE_CLASS_SAMPLE = """
SELECT string_split(path, '/')[2] AS class_name,
    (row_number() OVER (PARTITION BY class_name ORDER BY path))::INTEGER AS sample_no, path
FROM image_files WHERE regexp_full_match(path, 'train/(NORMAL|PNEUMONIA)/[^/]*[.]jpeg')
QUALIFY sample_no <= 200
"""
