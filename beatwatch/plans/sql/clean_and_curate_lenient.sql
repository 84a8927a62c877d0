SELECT * FROM {{ incidents | leniently_timed | cleaned }}
