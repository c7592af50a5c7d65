-- Distinct responses with every api_key query value (name in any case) replaced by ***.
SELECT DISTINCT response_id, request_id, endpoint,
       regexp_replace(url, '(?i)([?&]api_key=)[^&#]*', '\1***', 'g') AS url_redacted,
       regexp_matches(url, '(?i)[?&]api_key=') AS had_key
FROM api_responses
