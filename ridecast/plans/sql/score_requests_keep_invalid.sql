-- with: requests AS asked, predicted
SELECT request_id,
       coalesce(inputs[1], len(pu_labels))::INT AS pu_index,
       coalesce(inputs[2], len(do_labels))::INT AS do_index,
       NOT scorable AS doubtful,
       lenient_prediction AS prediction
FROM predicted JOIN saved_models USING (model_id)
WHERE newest
