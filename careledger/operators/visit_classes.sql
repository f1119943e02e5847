-- requires: _class_keyed_visits
SELECT visit_id, visit_rate, rate_key, class_name, mapped FROM _class_keyed_visits
