SELECT cpg_id, cpg_ref, count(*) AS n_documents FROM typed_brands GROUP BY ALL
