WITH {{conformed:date_id = DATE '2024-03-09'}}, {{created:accepted}}, {{company_pick}}
SELECT DATE '2024-03-10' AS run_date,
       (SELECT count(*) FROM conformed) AS snapshot_rows,
       (SELECT count(*) FROM conformed) - (SELECT count(*) FROM accepted) AS rejected,
       (SELECT count(*) FROM created) AS created,
       (SELECT count(*) FROM accepted WHERE tenant_id IN (SELECT tenant_id FROM accounts)) AS updated,
       (SELECT count(*) FROM accounts WHERE tenant_id NOT IN (SELECT tenant_id FROM conformed)) AS untouched,
       (SELECT count(*) FROM created n JOIN company_pick p ON p.tenant = n.tenant_id) AS company_links,
       (SELECT count(*) FROM created n JOIN contact_pick p ON p.cloud_tenant = n.tenant_id) AS contact_links
