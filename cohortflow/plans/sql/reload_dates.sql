SELECT DATE '2017-02-22' + range::INT AS as_of FROM range(8)
