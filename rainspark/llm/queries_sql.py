"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

CASE_INSENSITIVE_DUPLICATE_GROUPS = """
with folded as (
    select doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            as content
    from documents
)
select doc_id,
    max(doc_id) over copies as keep_id,
    count(*) over copies as group_size,
    doc_id = max(doc_id) over copies as kept,
    sha256(content) as text_sha256
from folded
window copies as (partition by content)
"""
