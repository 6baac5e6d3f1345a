-- Eleven engine characteristics by exact engine name.
SELECT f.flight_id, f.current_flight_time, f.engine_type, e.bpr AS bypass_ratio, e.cruise_thrust, e.cruise_sfc,
       e.ei_nox_to, e.ei_nox_co, e.ei_nox_app, e.ei_nox_idl, e.ei_co_to, e.ei_co_co, e.ei_co_app, e.ei_co_idl
FROM flight_features f LEFT JOIN engines e ON f.engine_type = e.engine
