SELECT * FROM {{ fitted_categories }}
