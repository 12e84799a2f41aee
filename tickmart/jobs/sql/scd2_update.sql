{{changed_dimension}}
