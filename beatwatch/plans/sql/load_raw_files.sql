SELECT * FROM {{ loaded }}
