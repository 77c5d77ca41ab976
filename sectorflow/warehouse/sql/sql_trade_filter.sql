-- One partner's trade in two years.
SELECT * FROM ${trade} WHERE partner_name = 'VELMORA' AND year BETWEEN 2020 AND 2021
