-- The store object of every distinct document.
SELECT DISTINCT ON (src_file, rec_pos) src_file, rec_pos, store.store_code, store.location, store.region
FROM txn_docs
