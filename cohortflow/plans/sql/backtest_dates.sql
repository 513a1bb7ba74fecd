SELECT unnest([DATE '2016-12-01', DATE '2017-03-01']) AS as_of
