WITH p0 AS (SELECT DISTINCT ON (ExternalId) * FROM persons),
px AS (SELECT *, Name.Convention AS conv,
        concat_ws(' ', nullif(Name.FamilyNamePrefix, ''), nullif(Name.FamilyName, '')) AS birth,
        concat_ws(' ', nullif(Name.FamilyNamePartnerPrefix, ''), nullif(Name.FamilyNamePartner, '')) AS partner FROM p0),
p AS (SELECT ExternalId, Name.NickName AS first, Contact.Business.Phone.Fixed AS phone,
        nullif(substring(trim(CASE WHEN partner <> '' AND conv = 'P' THEN partner
          WHEN partner <> '' AND conv = 'BP' THEN birth || ' - ' || partner
          WHEN partner <> '' AND conv = 'PB' THEN partner || ' - ' || birth ELSE birth END), 1, 64), '') AS last,
        len(list_filter(coalesce(Contracts, []), lambda c: c IS NOT NULL AND (c.StartDate IS NULL OR c.StartDate <= TIMESTAMP '2025-01-15 12:00:00')
          AND (c.EndDate IS NULL OR CAST(c.EndDate AS DATE) >= DATE '2025-01-15'))) > 0 AS employed FROM px),
a AS (SELECT u.id_user, u.Dummy2, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user WHERE u.Dummy2 <> ''),
m AS (SELECT p.ExternalId, count(a.id_user) AS n, min(a.ExtID) AS ext FROM p LEFT JOIN a ON lower(p.ExternalId) = lower(a.Dummy2) GROUP BY 1),
r AS (SELECT p.*, n, CASE WHEN n = 1 THEN coalesce(nullif(ext, ''), ExternalId) WHEN n = 0 THEN ExternalId END AS account_ref
      FROM p JOIN m USING (ExternalId)),
s AS (SELECT DISTINCT lower(ExtID) AS k, Action, AntipassbackEnabled, Dummy1, Dummy2, FirstName, LastName, PhoneNumber, Title,
             dtActivation AS act, dtExpiration AS exp FROM staging),
j AS (SELECT r.*, k, s.Action, act, exp, coalesce(act <= TIMESTAMP '2025-01-15 12:00:00' AND (exp IS NULL OR exp >= TIMESTAMP '2025-01-15 12:00:00'), false) AS open,
        count(*) OVER (PARTITION BY lower(account_ref)) AS sharers,
        list_filter([{'old': CAST(s.Action AS VARCHAR), 'new': '3', 'cap': 99},
          {'old': CASE WHEN s.AntipassbackEnabled THEN '1' ELSE '0' END, 'new': '0', 'cap': 99},
          {'old': s.Dummy1, 'new': 'IAM-SYNC', 'cap': 40}, {'old': s.Dummy2, 'new': ExternalId, 'cap': 40},
          {'old': s.FirstName, 'new': first, 'cap': 40}, {'old': s.LastName, 'new': last, 'cap': 50},
          {'old': s.PhoneNumber, 'new': phone, 'cap': 50}, {'old': s.Title, 'new': ExternalId, 'cap': 10},
          {'old': coalesce(k, '-'), 'new': coalesce(k, account_ref), 'cap': 32}],
          lambda x: k IS NULL OR lower(coalesce(nullif(x.old, 'NULL'), '')) <> lower(coalesce(nullif(x.new, 'NULL'), ''))) AS writes
      FROM r LEFT JOIN s ON lower(account_ref) = k),
e AS (SELECT *, n > 1 OR (account_ref IS NOT NULL AND sharers > 1)
        OR (employed AND len(list_filter(writes, lambda x: length(x.new) > x.cap)) > 0) AS is_error FROM j),
d AS (SELECT *, CASE WHEN is_error THEN CAST([] AS VARCHAR[])
        WHEN employed THEN list_filter([CASE WHEN k IS NULL THEN 'create' WHEN len(writes) > 0 THEN 'update' END,
                                        CASE WHEN NOT open THEN 'enable' END], lambda x: x IS NOT NULL)
        WHEN open AND Action <> 4 THEN ['disable'] ELSE CAST([] AS VARCHAR[]) END AS actions FROM e)
SELECT ExternalId, account_ref, employed, actions, is_error,
       CASE WHEN list_contains(actions, 'enable') THEN TIMESTAMP '2025-01-15' WHEN list_contains(actions, 'disable')
            THEN CASE WHEN CAST(act AS DATE) >= DATE '2025-01-14' THEN TIMESTAMP '2025-01-13' ELSE act END ELSE act END AS dtActivation,
       CASE WHEN list_contains(actions, 'enable') THEN NULL WHEN list_contains(actions, 'disable') THEN TIMESTAMP '2025-01-14' ELSE exp END AS dtExpiration
FROM d
