-- A WITH clause under which the six feed tables hold the records of the delivered files.
WITH delivered AS MATERIALIZED ({{csv_rows}}),
     utility1_circuits AS (FROM delivered WHERE folder = 'utility1/circuits'),
     utility2_circuits AS (FROM delivered WHERE folder = 'utility2/circuits'),
     utility1_install_der AS (FROM delivered WHERE folder = 'utility1/install_der'),
     utility2_install_der AS (FROM delivered WHERE folder = 'utility2/install_der'),
     utility1_planned_der AS (FROM delivered WHERE folder = 'utility1/planned_der'),
     utility2_planned_der AS (FROM delivered WHERE folder = 'utility2/planned_der')
