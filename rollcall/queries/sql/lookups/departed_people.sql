SELECT login, name, email FROM prepare_baseline ANTI JOIN prepare_hr USING (name)
