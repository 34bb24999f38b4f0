-- Each contact, and whether its address is well formed.
SELECT *, coalesce(
    regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'), false) AS is_valid
FROM user_contact
