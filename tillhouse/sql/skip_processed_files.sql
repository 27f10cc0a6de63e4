-- Eligible landing files without a ledger entry equal on path, size and modification time.
SELECT f.path, f.size_bytes, f.modified_at
FROM landing_files f
WHERE regexp_matches(f.path, '^incoming/[^/_.][^/]*\.json$') AND length(f.content) > 0
  AND NOT EXISTS (
    SELECT 1 FROM file_ledger l
    WHERE l.path = f.path AND l.size_bytes = f.size_bytes AND l.modified_at = f.modified_at
  )
