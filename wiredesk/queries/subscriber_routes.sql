SELECT p.pub_key, s.sub_key, s.site_name,
       CASE WHEN lower(s.sub_type) IS DISTINCT FROM 'wordpress' THEN 'unrouted'
            WHEN s.api_url IS NOT NULL
                 AND regexp_full_match(s.catid, '[+-]?[0-9]+')
                 AND try_cast(s.catid AS INTEGER) IS NOT NULL THEN 'ok'
            ELSE 'invalid' END AS status
FROM publishers p
JOIN subscribers s
  ON starts_with(s.sub_key, 'subscribers:')
 AND ends_with(substr(s.sub_key, 13),
               ':' || replace(replace(p.pub_key, 'publishers:', ''), 'http://', ''))
WHERE regexp_full_match(p.pubid, '[+-]?[0-9]+') AND try_cast(p.pubid AS INTEGER) IS NOT NULL
