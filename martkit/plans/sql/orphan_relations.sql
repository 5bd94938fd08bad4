-- Catalogue relations in schemas like 'dbt_%' (any case) whose name is not an upper-cased
-- manifest alias, with NOT IN semantics.
select table_schema, table_name, table_type
from catalog_relations
where table_schema ilike 'dbt_%'
  and table_name not in (select upper(alias) from model_manifest)
