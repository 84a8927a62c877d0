SELECT * FROM {{ fitted_numbers }}
