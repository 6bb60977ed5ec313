SELECT * FROM {{card_metadata_build}}
