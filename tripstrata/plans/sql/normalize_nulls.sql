SELECT * REPLACE (
    if(store_and_fwd_flag IN (FROM null_tokens), NULL, store_and_fwd_flag) AS store_and_fwd_flag,
    if(dispatch_note IN (FROM null_tokens), NULL, dispatch_note) AS dispatch_note
)
FROM trips_legacy
