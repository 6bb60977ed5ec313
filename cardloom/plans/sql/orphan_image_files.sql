WITH referred AS (
    SELECT path FROM {{image_download_plan}}
    UNION
    SELECT unnest(string_split(replace(image_paths, '\', '/'), ';')) FROM card_metadata
)
SELECT path, size_bytes FROM image_files ANTI JOIN referred USING (path)
