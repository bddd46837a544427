-- needs: emr_batch_run
SELECT table_name, layer, row_count FROM emr_batch_run WHERE row_count > 0
