SELECT asset_enterprise_key,
    sha256(concat_ws('|', *COLUMNS(* EXCLUDE (asset_enterprise_key, _bronze_record_id)))) AS row_hash
FROM conform_asset
