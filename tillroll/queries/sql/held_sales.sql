SELECT * FROM incomplete
