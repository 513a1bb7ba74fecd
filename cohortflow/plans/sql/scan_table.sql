SELECT * FROM stored_spending WHERE date BETWEEN DATE '2017-02-22' AND DATE '2017-03-01'
