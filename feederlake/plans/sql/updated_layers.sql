-- A WITH clause under which the feeds have gained the delivered rows, and current_circuits holds
-- the stored circuits after the update.
WITH utility1_circuits AS (
    FROM utility1_circuits UNION ALL BY NAME FROM delivered WHERE folder = 'utility1/circuits'
), utility2_circuits AS (
    FROM utility2_circuits UNION ALL BY NAME FROM delivered WHERE folder = 'utility2/circuits'
), utility1_install_der AS (
    FROM utility1_install_der
    UNION ALL BY NAME FROM delivered WHERE folder = 'utility1/install_der'
), utility2_install_der AS (
    FROM utility2_install_der
    UNION ALL BY NAME FROM delivered WHERE folder = 'utility2/install_der'
), utility1_planned_der AS (
    FROM utility1_planned_der
    UNION ALL BY NAME FROM delivered WHERE folder = 'utility1/planned_der'
), utility2_planned_der AS (
    FROM utility2_planned_der
    UNION ALL BY NAME FROM delivered WHERE folder = 'utility2/planned_der'
), refreshed AS ({{silver_circuits_scd}}),
current_circuits AS (
    FROM refreshed UNION ALL FROM stored ANTI JOIN refreshed USING (utility_id, circuit_id)
)
