SELECT DATE '2017-03-01' AS as_of
