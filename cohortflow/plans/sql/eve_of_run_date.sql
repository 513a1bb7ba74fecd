SELECT DATE '2017-02-28' AS as_of
