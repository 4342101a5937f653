SELECT name, email FROM prepare_hr SEMI JOIN prepare_baseline USING (name)
